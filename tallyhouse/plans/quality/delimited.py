"""Check TSV files for formatting errors that cause spreadsheet tools and loaders to parse them incorrectly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import configure_session
from tallyhouse.sources.warehouse import Warehouse

WRONG_WIDTH = "wrong_width"
UNESCAPED_QUOTE = "unescaped_quote"
BARE_QUOTE = "bare_quote"


def _quoting_error(cell: Column, position: Column) -> Column:
    """Check a cell against RFC 4180: quotes must be doubled in quoted cells and are not allowed in unquoted ones."""
    is_quoted = (F.length(cell) >= 2) & cell.startswith('"') & cell.endswith('"')
    has_unescaped_quote = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit("")
    ).contains('"')
    reason = F.when(is_quoted, F.when(has_unescaped_quote, UNESCAPED_QUOTE)).when(
        cell.contains('"'), BARE_QUOTE
    )
    return F.struct((position + 1).alias("column_no"), reason.alias("reason"))


def validate_lines(lines: DataFrame, width: int) -> DataFrame:
    """Add ``first_cell`` and a ``faults`` array for each ``line``. Every tab is treated as a delimiter."""
    cells = F.col("cells")
    width_error = F.when(F.array_size(cells) != width, WRONG_WIDTH)
    line_check = F.struct(
        F.lit(None).cast("int").alias("column_no"), width_error.alias("reason")
    )
    checks = F.array_prepend(F.transform(cells, _quoting_error), line_check)
    return lines.withColumn("cells", F.split("line", "\t")).select(
        *lines.columns,
        F.get(cells, 0).alias("first_cell"),
        F.filter(checks, lambda check: check["reason"].isNotNull()).alias("faults"),
    )


def check_tab_separated(path: str, warehouse: Warehouse) -> DataFrame:
    """Validate a TSV file or directory of part files, and count lines and errors grouped by the first cell.

    The first line is the header and sets the expected column count; part files may repeat it. Each error is written to
    ``delimited_file_faults`` with its file, line, column and reason, and the pass/fail result is reported.
    """
    lines = warehouse.spark.read.text(path).select(
        F.col("_metadata.file_name"), F.col("value").alias("line")
    )
    first_row = warehouse.spark.read.text(min(lines.inputFiles())).first()
    header = first_row.value if first_row else ""
    validated = validate_lines(
        lines.filter(F.col("line") != header), width=header.count("\t") + 1
    )

    errors = warehouse.table("delimited_file_faults").replace(
        validated.select("file_name", "line", F.inline("faults"))
    )
    error_count = errors.count()
    warehouse.report(
        "delimited_file_check",
        {"path": path, "faults": error_count, "passed": error_count == 0},
    )

    def count_errors(reason: str) -> Column:
        return F.sum(
            F.array_size(F.filter("faults", lambda error: error["reason"] == reason))
        )

    return validated.groupBy("first_cell").agg(
        F.count("*").alias("lines"),
        count_errors(WRONG_WIDTH).alias("wrong_width"),
        count_errors(UNESCAPED_QUOTE).alias("unescaped_quotes"),
        count_errors(BARE_QUOTE).alias("bare_quotes"),
        F.count_if(F.array_size("faults") == 0).alias("clean_lines"),
    )


def file_check(
    spark: SparkSession, path: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check a TSV file or directory of part files for incorrect column counts and quoting errors."""
    return check_tab_separated(path, Warehouse(configure_session(spark), warehouse_dir))
