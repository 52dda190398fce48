"""Helpers for building test inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.expected import expected_sql, inline_dependencies
from tallyhouse.sources.raw import SCHEMAS


def _to_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_sources(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all raw tables to ``folder`` and return it as a ``source_dir``. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables, f"no such raw table: {list(tables)}"
    return str(folder)


def collect_dicts(df: DataFrame, *columns: str) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return (df.select(*columns) if columns else df).toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df, *columns)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(source_dir: str, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB against the raw tables, inlining any packaged statements it references."""
    return execute_sql(source_dir, inline_dependencies(statement))


def execute_sql(source_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'").fetchall()
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            ).fetchall()
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def _flatten(value: object) -> list:
    """Flatten a nested value into a list of normalized scalars, including field names and list lengths."""
    if isinstance(value, Mapping):
        return [
            leaf for name, field in value.items() for leaf in (name, *_flatten(field))
        ]
    if isinstance(value, list):
        return [len(value), *(leaf for element in value for leaf in _flatten(element))]
    if isinstance(value, datetime):
        return [value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)]
    return [value.normalize() + 0 if isinstance(value, Decimal) else value]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use a 1e-9 tolerance; other values are exact."""

    def sort_key(leaves: list) -> tuple:
        non_floats = [repr(leaf) for leaf in leaves if not isinstance(leaf, float)]
        return non_floats, [leaf for leaf in leaves if isinstance(leaf, float)]

    for actual_row, expected_row in zip(
        *(sorted(map(_flatten, rows), key=sort_key) for rows in (actual, expected)),
        strict=False,
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got\n{actual_row}\ninstead of\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, statement_name: str, source_dir: str) -> None:
    assert_same_rows(
        collect_dicts(df), execute_sql(source_dir, expected_sql(statement_name))
    )
