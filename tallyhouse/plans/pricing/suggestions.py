"""Suggest prices for the items in accounts' price lists using a saved model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.logic import share_where
from tallyhouse.functions.text import normalised
from tallyhouse.operators.joins import join_dimension
from tallyhouse.plans.accounts.profiles import infer_home_states
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.documents.loads import read_saved_items
from tallyhouse.plans.pricing.extract import Extract, default_run_id
from tallyhouse.plans.pricing.model import PriceModel, trained_model
from tallyhouse.plans.pricing.neighbours import (
    find_nearest_names,
    choose_route,
    compute_weighted_medians,
)
from tallyhouse.plans.pricing.release import Manifest
from tallyhouse.sources.scratch import run_concurrently, stage

ROUTES = ["no_state", "suppressed", "vocabulary", "neighbour", "model", "silent"]
_QUARTILE_COLUMNS = ["p25", "p50", "p75"]


def suggest_prices(model: PriceModel, wanted: DataFrame, month: int) -> DataFrame:
    """Return the ``route``, ``nearest_name`` and price quartiles for each distinct ``name_norm`` and ``state``.

    Vocabulary names are scored directly unless suppressed. Rewordings of them use the weighted medians of their
    neighbours' quartiles, less similar but related names use the model's text branch, and all others get no price.
    """
    vocabulary = model.vocabulary()
    names = wanted.select("name_norm").distinct()
    matches = stage(
        find_nearest_names(
            stage(names.join(vocabulary, "name_norm", "left_anti")), vocabulary
        )
    )
    vocabulary_route = F.when(F.col("suppress"), "suppressed").when(
        ~F.col("suppress"), "vocabulary"
    )
    routed = stage(
        wanted.join(vocabulary.select("name_norm", "suppress"), "name_norm", "left")
        .join(matches.filter("rank = 1"), "name_norm", "left")
        .withColumn("route", F.coalesce(vocabulary_route, choose_route("similarity")))
        .withColumn(
            "nearest_name", F.when(F.col("route") == "neighbour", F.col("match"))
        )
        .select("name_norm", "state", "route", "nearest_name")
    )
    # Match directly scored names to themselves, so the weighted median returns their own prediction.
    direct_inputs = routed.filter(F.col("route").isin("vocabulary", "model"))
    direct_inputs = direct_inputs.withColumns(
        {"match": F.col("name_norm"), "similarity": F.lit(1.0)}
    )
    neighbour_inputs = routed.filter(F.col("route") == "neighbour").join(
        matches.drop("rank"), "name_norm"
    )
    model_inputs = direct_inputs.unionByName(neighbour_inputs).withColumnsRenamed(
        {"name_norm": "item_name", "match": "name_norm"}
    )
    predictions = model.predict(
        stage(model_inputs.withColumn("month_no", F.lit(month)))
    )
    intervals = compute_weighted_medians(
        predictions, ["item_name", "state"], _QUARTILE_COLUMNS
    )
    return routed.join(
        intervals.withColumnRenamed("item_name", "name_norm"),
        ["name_norm", "state"],
        "left",
    )


def saved_item_price_suggestions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    version: str | None = None,
) -> DataFrame:
    """Suggest a price range for each named saved item by account state and month, and report each route's share.

    ``version`` defaults to the published model, and is trained only if not already saved. The items' existing
    prices do not affect the suggestions.
    """
    export = Export.open(spark, source_dir, warehouse_dir)
    version = (
        version
        or Manifest.of(export.warehouse).read()["active"]
        or default_run_id(as_of)
    )

    def load_or_train_model() -> PriceModel:
        model = PriceModel.of_run(export.warehouse, version)
        extract = Extract(export.warehouse, version)
        return (
            model
            if model.is_finished
            else trained_model(extract.freeze(source_dir, as_of))
        )

    states = infer_home_states(export.clients()).join(
        export.customer_accounts(), "account_id", "left_semi"
    )
    named_items = (
        read_saved_items(source_dir, export)
        .withColumn("name_norm", normalised("name"))
        .dropna(subset="name_norm")
    )
    model, items = run_concurrently(
        spark,
        load_or_train_model,
        lambda: stage(join_dimension(named_items, states, "account_id")),
    )

    predictions = suggest_prices(
        model, items.select("name_norm", "state").dropna().distinct(), as_of.month
    )
    suggestions = join_dimension(items, predictions, ["name_norm", "state"]).fillna(
        {"route": "no_state"}
    )
    output_cols = [
        "item_id",
        "account_id",
        "name_norm",
        "state",
        "price",
        "route",
        "nearest_name",
        *_QUARTILE_COLUMNS,
    ]
    versioned = suggestions.select(*output_cols, F.lit(version).alias("model_version"))
    stored = export.store("mart_price_suggestions", versioned, model_version=version)
    route_shares = stored.agg(
        *(share_where(F.col("route") == name).alias(name) for name in ROUTES)
    )
    export.warehouse.report(
        "saved_item_price_suggestions",
        {"version": version} | route_shares.first().asDict(),
    )
    return stored.select(*output_cols)
