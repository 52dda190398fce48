"""Account and person dimensions, and identity resolution for product events."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ids import short_id
from tallyhouse.functions.logic import (
    is_true,
    null_to_empty_array,
    safe_divide,
    sum_where,
)
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picks import first_per_key
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.identity.bridges import (
    extract_owned_accounts,
    extract_platform_links,
)
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import stage, stage_all
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Identities:
    """Identity mappings: an account belongs to a platform user (a person), who may be linked to master users."""

    identifiers: DataFrame
    masters: DataFrame
    live_accounts: DataFrame
    export: Export

    @classmethod
    def of(cls, export: Export) -> "Identities":
        inputs = export.identifiers().select("account_id", "user_id"), export.masters()
        are_stored = all(
            export.stored(name) is not None
            for name in ("src_account_identifiers", "src_master_users")
        )
        return cls(
            *(inputs if are_stored else stage_all(*inputs)),
            export.accounts().select("account_id"),
            export,
        )

    def known_accounts(self) -> DataFrame:
        """Return every account that is live or still has identifiers, with its platform user id."""
        live_accounts = self.live_accounts.withColumn("is_live", F.lit(True))
        accounts = self.account_persons().join(live_accounts, "account_id", "full")
        return accounts.withColumns(
            {"account_short": short_id("account_id"), "is_live": is_true("is_live")}
        )

    def account_persons(self) -> DataFrame:
        return self.identifiers.select(
            "account_id", F.col("user_id").alias("platform_user_id")
        )

    def person_masters(self) -> DataFrame:
        """Return the lowest master user id linked to each person."""
        links = extract_platform_links(self.masters)
        return links.groupBy("platform_user_id").agg(
            F.min("master_user_id").alias("master_user_id")
        )

    def account_dimension(self) -> DataFrame:
        """Return every known account with its platform user and master user ids."""
        accounts = stage(self.known_accounts())
        owners = (
            extract_owned_accounts(self.masters)
            .groupBy("account_id")
            .agg(F.min("master_user_id").alias("owner"))
        )
        joined = join_dimension(
            accounts.join(owners, "account_id", "left"),
            self.person_masters(),
            "platform_user_id",
        )
        return join_dimension(
            joined, find_short_id_collisions(accounts, "account_short"), "account_short"
        ).select(
            "account_id",
            "account_short",
            "platform_user_id",
            F.col("is_live").alias("in_accounts_snapshot"),
            F.col("owner").alias("master_via_owner"),
            F.col("master_user_id").alias("master_via_platform_link"),
            F.isnull("colliding_ids").alias("short_is_unique"),
        )

    def person_dimension(self) -> DataFrame:
        """Return every person with their master users and accounts.

        A person who appears only in links has no direct accounts and inherits those owned by their master users.
        """
        direct = self.account_persons().filter(F.isnotnull("platform_user_id"))
        links = extract_platform_links(self.masters, "accounts")
        link_only = join_dimension(
            links,
            direct.select("platform_user_id").distinct(),
            "platform_user_id",
            "left_anti",
        )
        inherited = extract_owned_accounts(link_only, "platform_user_id").drop(
            "master_user_id"
        )
        accounts = (
            direct.unionByName(inherited)
            .groupBy("platform_user_id")
            .agg(F.sort_array(F.collect_set("account_id")).alias("account_ids"))
        )
        masters = links.groupBy("platform_user_id").agg(
            F.min("master_user_id").alias("master_user_id"),
            F.count_distinct("master_user_id").alias("master_count"),
        )
        account_count = F.array_size(null_to_empty_array("account_ids")).cast("bigint")
        return accounts.join(masters, "platform_user_id", "full").select(
            "platform_user_id",
            short_id("platform_user_id").alias("user_short"),
            "master_user_id",
            F.zeroifnull("master_count").alias("master_count"),
            null_to_empty_array("account_ids").alias("account_ids"),
            account_count.alias("account_count"),
            F.when(account_count == 1, F.get("account_ids", 0)).alias(
                "sole_account_id"
            ),
        )


def find_short_id_collisions(dimension: DataFrame, short_id_column: str) -> DataFrame:
    """Return short ids that map to multiple full ids, which makes event resolution ambiguous."""
    counts = dimension.groupBy(short_id_column).agg(F.count("*").alias("colliding_ids"))
    return counts.filter(F.col("colliding_ids") > 1)


@dataclass(frozen=True)
class EventResolver:
    """Resolves the short ids on product events to full ids. Collisions resolve to the lowest full id."""

    accounts: DataFrame
    persons: DataFrame

    @classmethod
    def of(cls, identities: Identities) -> "EventResolver":
        masters = identities.person_masters()
        person = F.struct("platform_user_id", "master_user_id")
        accounts = join_dimension(
            identities.known_accounts(), masters, "platform_user_id"
        ).select(
            "account_short",
            F.col("account_id").alias("account_id_full"),
            person.alias("account_person"),
        )
        persons = (
            identities.account_persons()
            .select("platform_user_id")
            .dropna()
            .unionByName(masters, allowMissingColumns=True)
            .select(
                short_id("platform_user_id").alias("user_short"), person.alias("person")
            )
        )
        person_order = [
            "person.platform_user_id",
            F.asc_nulls_last("person.master_user_id"),
        ]
        return cls(
            first_per_key(accounts, ["account_short"], ["account_id_full"]),
            first_per_key(persons, ["user_short"], person_order),
        )

    @classmethod
    def open(
        cls, spark: SparkSession, source_dir: str, warehouse_dir: str | None
    ) -> "EventResolver":
        return cls.of(Identities.of(Export.open(spark, source_dir, warehouse_dir)))

    def resolve(self, events: DataFrame) -> DataFrame:
        """Add ``account_id_full``, ``platform_user_id`` and ``master_user_id`` without dropping or duplicating rows.

        Only ``user_id`` and ``account_id`` are read, so reports can pre-aggregate by those columns. Old app
        builds send the account id as ``user_id``, so it is the fallback join key for accounts.
        """
        keyed_events = events.withColumns(
            {
                "account_short": F.coalesce("account_id", "user_id"),
                "user_short": short_id("user_id"),
            }
        )
        joined = join_dimension(
            join_dimension(keyed_events, self.accounts, "account_short"),
            self.persons,
            "user_short",
        )
        resolved = joined.withColumn("person", F.coalesce("person", "account_person"))
        return resolved.select(*events.columns, "account_id_full", "person.*")


def _write_dimension(
    export: Export, table_name: str, dimension: DataFrame, short_id_column: str
) -> DataFrame:
    stored_dimension = export.store(table_name, dimension)
    collisions = export.store(
        f"{table_name}_collisions",
        find_short_id_collisions(stored_dimension, short_id_column),
    )
    export.warehouse.report(table_name, {"colliding_short_ids": collisions.count()})
    return stored_dimension


def account_identity_dim(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the account dimension, with each account's short id, person and masters; report id collisions."""
    export = Export.open(spark, source_dir, warehouse_dir)
    dimension = Identities.of(export).account_dimension()
    return _write_dimension(export, "dim_account_identity", dimension, "account_short")


def platform_user_dim(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the person dimension, with each person's masters and accounts; report id collisions."""
    export = Export.open(spark, source_dir, warehouse_dir)
    dimension = Identities.of(export).person_dimension()
    return _write_dimension(export, "dim_platform_user", dimension, "user_short")


def events_resolved(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the temp view ``v_events_resolved``: deduplicated product events with account, person and master ids.

    Reports the match rate, since every person-level metric undercounts by the unresolved events.
    """
    events = read_raw(spark, source_dir, "product_events")
    # Resolve each id pair once so the events need only one join. Using a struct makes the join key null-safe.
    actor_key = F.struct("user_id", "account_id").alias("actor")
    event_counts = (
        events.select("insert_id", "user_id", "account_id")
        .distinct()
        .groupBy("user_id", "account_id")
        .count()
    )
    actors = stage(
        EventResolver.open(spark, source_dir, warehouse_dir).resolve(event_counts)
    )
    match_rates = actors.agg(
        F.sum("count").alias("events"),
        safe_divide(
            sum_where(F.isnotnull("platform_user_id"), "count"), F.sum("count")
        ).alias("person_share"),
        safe_divide(
            sum_where(F.isnotnull("account_id_full"), "count"), F.sum("count")
        ).alias("account_share"),
    )
    Warehouse(spark, warehouse_dir).report(
        "events_resolved", match_rates.first().asDict()
    )

    view = (
        events.select("insert_id", "event_time", "event_type", actor_key)
        .distinct()
        .join(
            actors.select(
                actor_key, "account_id_full", "platform_user_id", "master_user_id"
            ),
            "actor",
            "left",
        )
        .drop("actor")
    )
    view.createOrReplaceTempView("v_events_resolved")
    return view
