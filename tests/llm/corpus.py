"""Small corpora for tests. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = ["ba", "ne", "ri", "ko", "lu", "sa", "te", "vi", "gö", "zé", "pa", "hu"]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "document",
    "row",
    "node",
    "term",
    "score",
    "shard",
    "marked",
    "spans",
    "lines",
    "n_bytes",
    "rank",
    "seed",
]


def words(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int = 60) -> str:
    return " ".join(words(seed, count))


# Null, empty, whitespace-only, special-character and very long texts; duplicate rows; a duplicate id; null ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (9004, "It's 中文 😀\x00\x1c  <|endoftext|>'ll   end 　"),
    (9005, generate_text(9005, 60_000)),
    (9006, "z" * 70_000),
    (9007, generate_text(9007)),
    (9007, generate_text(9007)),
    (9007, generate_text(9008)),
    (None, generate_text(9009)),
    (None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
        | {"source": F.lit(None).cast("string")}
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame, coalesced to two partitions, with extra columns to test name collisions."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).coalesce(2)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``tests.support.collect_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
