"""Invoice activity events derived by comparing consecutive saved versions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_distinct_from, is_true
from tallyhouse.functions.money import TOTAL_TYPE, array_sum
from tallyhouse.operators.ordered import with_previous
from tallyhouse.sources.raw import read_raw

# Changes in the received amount within this tolerance are rounding corrections, not payments.
PAYMENT_TOLERANCE = 1
_VERSIONS_PER_SLICE = 10_000
_COMPARED_COLUMNS = ["status", "mail_status", "sent_method", "received"]
_DETAIL_TYPES = {
    "from_value": "string",
    "to_value": "string",
    "from_amount": TOTAL_TYPE,
    "to_amount": TOTAL_TYPE,
    "by_psp": "boolean",
}


def _build_event(name: str, condition: Column, **details: Column) -> Column:
    fields = [
        F.lit(details.get(field)).cast(data_type).alias(field)
        for field, data_type in _DETAIL_TYPES.items()
    ]
    return F.when(condition, F.struct(F.lit(name).alias("event"), *fields))


def _has_changed(column: str) -> Column:
    return is_distinct_from(column, f"previous.{column}")


def _build_change_event(column: str, should_emit: Column | bool = True) -> Column:
    values = {"from_value": F.col(f"previous.{column}"), "to_value": F.col(column)}
    return _build_event(
        f"{column}_changed", _has_changed(column) & should_emit, **values
    )


def build_timeline(versions: DataFrame) -> DataFrame:
    """Return one row per version and event: creation, payment, or a change of status, mail status or sent method."""
    snapshots = versions.withColumn("received", array_sum("received_payments")).select(
        "invoice_id",
        "version_no",
        "account_id",
        "modified_time",
        "actor_type",
        "total_amount",
        *_COMPARED_COLUMNS,
    )
    slice_id = F.floor(F.col("version_no") / _VERSIONS_PER_SLICE)
    transitions = with_previous(
        snapshots.distinct(),
        ["invoice_id"],
        ["version_no"],
        slice_id,
        _COMPARED_COLUMNS,
    )

    is_first_email = F.isnull("previous.sent_method") & is_true(
        F.col("sent_method") == "Email"
    )
    is_card_payment = _has_changed("status") & (F.col("status") == "PaidByCard")
    change_events = F.array(
        _build_change_event("status"),
        _build_change_event("mail_status"),
        # Skip this event when the first email also changes the mail status, since that event already covers it.
        _build_change_event(
            "sent_method", ~(is_first_email & _has_changed("mail_status"))
        ),
        _build_event(
            "payment_received",
            is_card_payment
            | (
                F.abs(F.col("received") - F.col("previous.received"))
                > PAYMENT_TOLERANCE
            ),
            from_amount=F.col("previous.received"),
            to_amount=F.when(is_card_payment, F.col("total_amount")).otherwise(
                F.col("received")
            ),
            by_psp=is_card_payment,
        ),
    )
    creation_events = F.array(
        _build_event("created", F.lit(True), to_value=F.col("status"))
    )
    return (
        transitions.withColumn(
            "entry",
            F.explode(
                F.when(F.isnull("previous"), creation_events).otherwise(change_events)
            ),
        )
        .filter(F.isnotnull("entry"))
        .select(
            "invoice_id",
            "version_no",
            "entry.event",
            "account_id",
            "modified_time",
            F.coalesce("actor_type", F.lit("Unknown")).alias("actor_type"),
            *(f"entry.{field}" for field in _DETAIL_TYPES),
        )
    )


def invoice_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive every invoice's activity timeline from its consecutive versions."""
    return build_timeline(read_raw(spark, source_dir, "invoice_versions"))
