"""Readers and writers for CSV, TSV and JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Spark's text formats truncate timestamps to milliseconds by default.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}


def write_csv(
    df: DataFrame, path: str, separator: str = ",", folder_per: str | None = None
) -> None:
    """Write RFC 4180 files with a header. Nulls are written as empty fields and empty strings as ``""``."""
    writer = df.write.partitionBy(folder_per) if folder_per else df.write
    writer.options(**_CSV_OPTIONS).csv(
        path,
        sep=separator,
        timestampFormat=TIMESTAMP_FORMAT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, separator: str = ","
) -> DataFrame:
    """Read the output of ``write_csv`` losslessly, failing on any row that does not match the schema."""
    # With the default nullValue (an empty string), Spark would also read a quoted "" as null.
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path, sep=separator, nullValue="\0", multiLine=True, mode="FAILFAST"
    )


def write_tsv(df: DataFrame, path: str) -> None:
    """Write human-readable TSV files, replacing tabs and line breaks in values with spaces."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    write_csv(
        df.withColumns(
            {name: F.translate(name, "\t\r\n", "   ") for name in string_cols}
        ),
        path,
        "\t",
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.json(path, timestampFormat=TIMESTAMP_FORMAT)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines with an explicit schema, failing on any line that does not match it."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")
