"""Redact work notes for analysis, withholding those likely to still contain a name or location.

The span confidence threshold decides what to mask, but not whether the remaining text is safe. The tagger also
estimates the probability of a missed entity, so the few notes with most of the misses can be held for manual review.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import (
    first_matching_label,
    is_true,
    safe_divide,
    sum_where,
)
from tallyhouse.functions.redaction import mask_identifiers
from tallyhouse.plans.privacy.tagger import (
    KINDS,
    SPANS,
    THRESHOLD,
    EntityTagger,
    mask_spans,
    tagger_tokens,
)
from tallyhouse.plans.privacy.tagging import (
    current_tagger,
    is_held_out,
    read_work_notes,
)
from tallyhouse.plans.privacy.tokens import word_usage
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Warehouse

MAX_RISK = 0.1
REVIEWED = "reviewed"
TAGGED = "tagged"
WITHHELD = "withheld"

_ALPHANUMERIC_PATTERN = r"[\p{L}\d]"


def _is_valid_mark(mark: Column) -> Column:
    start, stop = mark["start"], mark["stop"]
    return is_true(
        mark["kind"].isin(*KINDS)
        & (start >= 0)
        & (start < stop)
        & (stop <= F.length("notes"))
    )


def _reviewed_spans() -> Column:
    """Return a note's annotations as sorted spans, or null if it is unreviewed or any are invalid or overlap."""
    marks = F.sort_array(F.array_distinct("marks"))
    overlaps = F.zip_with(
        F.array_prepend(marks["stop"], 0),
        marks["start"],
        lambda prev_stop, start: start < prev_stop,
    )
    is_valid = F.forall("marks", _is_valid_mark) & ~is_true(
        F.array_contains(overlaps, True)
    )
    return F.when(
        is_valid,
        F.transform(marks, lambda mark: mark.withField("confidence", F.lit(1.0))),
    )


def _with_leak_risk(
    notes: DataFrame, text_col: str, tagger: EntityTagger | None
) -> DataFrame:
    """Add ``spans`` and ``leak_risk`` for ``text_col``. Without a tagger, risk is 1 if it has alphanumerics, else 0."""
    if tagger is None:
        risk = is_true(F.col(text_col).rlike(_ALPHANUMERIC_PATTERN)).cast("double")
        return notes.withColumns({"spans": F.array().cast(SPANS), "leak_risk": risk})
    tokens = stage(tagger_tokens(notes, ["note_id"], text_col))
    return notes.join(
        tagger.spans(tokens, ["note_id"], word_usage(tokens)), "note_id", "left"
    ).fillna(0.0, "leak_risk")


def release_notes(
    notes: DataFrame, tagger: EntityTagger | None, max_risk: float = MAX_RISK
) -> DataFrame:
    """Compute ``status``, ``leak_risk`` and ``redacted`` text for rows of ``note_id, account_id, notes, marks``.

    Manual annotations are masked first, then identifiers, then the tagger's spans, which catch what the reviewer
    missed. A note without a valid review is withheld (its text is null) if its risk exceeds ``max_risk``.
    """
    reviewed = notes.withColumn("review", _reviewed_spans())
    masked = reviewed.withColumns(
        {
            "is_reviewed": F.isnotnull("review"),
            "redacted": mask_identifiers(mask_spans("notes", "review")),
        }
    )
    scored = _with_leak_risk(stage(masked.drop("marks", "review")), "redacted", tagger)
    status = first_matching_label(
        {REVIEWED: F.col("is_reviewed"), TAGGED: F.col("leak_risk") <= max_risk},
        WITHHELD,
    )
    redacted = F.when(status != WITHHELD, mask_spans("redacted", "spans"))
    return scored.select(
        "note_id",
        "account_id",
        status.alias("status"),
        "leak_risk",
        redacted.alias("redacted"),
    )


def evaluate_leakage(scored: DataFrame, limits: Sequence[float]) -> DataFrame:
    """Compute release and leak rates per ``max_risk`` limit from rows of ``notes, marks, spans, leak_risk``.

    A note counts as ``leaking`` if an annotated letter or digit lies outside all predicted spans. ``expected_leaking``
    is the sum of the released notes' risks, and is close to that count if the risks are well calibrated.
    """

    def is_exposed(offset: Column) -> Column:
        is_masked = F.exists(
            "spans", lambda span: (span["start"] <= offset) & (offset < span["stop"])
        )
        return ~is_true(is_masked) & F.substr("notes", offset + 1, F.lit(1)).rlike(
            _ALPHANUMERIC_PATTERN
        )

    def is_missed(mark: Column) -> Column:
        return F.exists(F.sequence(mark["start"], mark["stop"] - 1), is_exposed)

    labeled = scored.select(
        "leak_risk",
        F.exists(F.filter("marks", _is_valid_mark), is_missed).alias("leaks"),
    )
    exploded = labeled.withColumn(
        "max_risk", F.explode(F.lit(sorted(set(map(float, limits)))))
    )
    is_released = F.col("leak_risk") <= F.col("max_risk")
    counts = exploded.groupBy("max_risk").agg(
        F.count("*").alias("notes"),
        F.count_if(is_released).alias("released"),
        F.count_if(is_released & F.col("leaks")).alias("leaking"),
        sum_where(is_released, "leak_risk").alias("expected_leaking"),
    )
    shares = {
        "released_share": safe_divide("released", "notes"),
        "leaking_share": safe_divide("leaking", "released"),
    }
    return counts.withColumns(shares)


def work_note_release(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    threshold: float = THRESHOLD,
    max_risk: float = MAX_RISK,
) -> DataFrame:
    """Store redacted work notes for analysis, withholding those likely to still contain a name.

    The withheld notes, by descending risk, form the review queue. Once annotated, a note is released by the next run
    and becomes training data for the next tagger.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    notes = read_work_notes(spark, source_dir)
    tagger = current_tagger(source_dir, warehouse, threshold)
    return warehouse.table("mart_released_work_notes").replace(
        release_notes(notes, tagger, max_risk)
    )


def note_leak_eval(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    threshold: float = THRESHOLD,
    limits: Sequence[float] = (0.01, 0.03, MAX_RISK, 0.3, 1.0),
) -> DataFrame:
    """Measure how many notes from held-out accounts are released at each risk limit, and how many of those leak."""
    notes = read_work_notes(spark, source_dir).filter(
        is_held_out() & F.isnotnull("marks")
    )
    tagger = current_tagger(source_dir, Warehouse(spark, warehouse_dir), threshold)
    return evaluate_leakage(_with_leak_risk(notes, "notes", tagger), limits)
