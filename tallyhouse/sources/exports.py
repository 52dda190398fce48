"""Document store exports: directories of gzipped JSON Lines, finalized by a ``.complete`` marker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.extended_json import string
from tallyhouse.functions.json_text import parse_partial_object, get_parsed_fields
from tallyhouse.functions.logic import prevent_inlining, first_matching_label
from tallyhouse.operators.picks import first_per_key
from tallyhouse.sources.paths import StoragePath
from tallyhouse.sources.raw import SCHEMAS

COMPLETION_MARKER = ".complete"
DOCUMENT_KEY = ["snapshot_id", "collection_name", "doc_id"]

# Gzip is not splittable, so each file is read by a single task and must stay small.
LINES_PER_FILE = 200_000


def write_export_folders(lines: DataFrame, path: str) -> None:
    """Write gzipped text partitioned by snapshot and collection. Completion markers are written after all data."""
    # Tabs can safely replace line breaks: both are whitespace between JSON tokens and illegal inside a string.
    normalized = lines.withColumn(
        "raw_line", F.regexp_replace("raw_line", r"[\r\n]", "\t")
    )
    is_marker = F.col("collection_name") == COMPLETION_MARKER
    for df in (normalized.filter(~is_marker), normalized.filter(is_marker)):
        writer = df.write.mode("append").partitionBy("snapshot_id", "collection_name")
        writer.option("maxRecordsPerFile", LINES_PER_FILE).text(
            path, compression="gzip"
        )


def read_export_folders(root: StoragePath) -> DataFrame:
    """Read export directories with the schema of the raw ``snapshot_lines`` table, including marker rows."""
    schema = SCHEMAS["snapshot_lines"]
    if not root.partitions("snapshot_id"):
        return root.spark.createDataFrame([], schema)
    return (
        root.spark.read.schema(schema)
        .text(root.uri)
        .select("snapshot_id", "collection_name", "raw_line")
        .fillna("")
    )


def list_completed_exports(root: StoragePath) -> list[str]:
    """List the snapshot IDs under ``root`` that have a completion marker, oldest first. Reads no data."""
    exports = root.partitions("snapshot_id")
    return sorted(
        name
        for name, folder in exports.items()
        if COMPLETION_MARKER in folder.partitions("collection_name")
    )


def choose_export(lines: DataFrame, snapshot_id: str | None = None) -> str | None:
    """Return the latest completed snapshot ID, or None. If given, ``snapshot_id`` must be complete and is returned."""
    markers = lines.filter(F.col("collection_name") == COMPLETION_MARKER)
    if snapshot_id is not None:
        markers = markers.filter(F.col("snapshot_id") == snapshot_id)
    latest_marker = markers.select("snapshot_id").orderBy(F.desc("snapshot_id")).first()
    if latest_marker is None and snapshot_id is not None:
        raise ValueError(f"{snapshot_id!r} is not a completed export")
    return latest_marker and latest_marker.snapshot_id


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``doc_id`` to valid document lines and a ``rejection`` reason to invalid ones."""
    line = F.col("raw_line")
    parsed = lines.filter(F.col("collection_name") != COMPLETION_MARKER).withColumn(
        "scan", parse_partial_object(line, "_id variant")
    )
    fields = get_parsed_fields("scan")
    with_doc_id = parsed.withColumn(
        "doc_id", prevent_inlining(F.when(line.startswith("{"), string(fields["_id"])))
    )
    rejection_rules = {
        "not_an_object": ~line.startswith("{"),
        "invalid_json": fields.isNull(),
        "no_string_id": F.isnull("doc_id"),
    }
    return with_doc_id.withColumn(
        "rejection", first_matching_label(rejection_rules)
    ).drop("scan")


def read_documents(lines: DataFrame, collection: str, schema: str) -> DataFrame:
    """Parse a collection's documents into ``snapshot_id``, ``doc_id`` and one column per field of ``schema``.

    Documents are deduplicated by ID within each snapshot, keeping the lexicographically greatest line. Only raw
    text is shuffled, so all readers of a collection in one query plan can reuse the exchange. Fields that do not
    match the schema are null.
    """
    documents = parse_lines(
        lines.filter(F.col("collection_name") == collection)
    ).filter(F.isnotnull("doc_id"))
    deduplicated = first_per_key(
        documents, ["doc_id", "snapshot_id"], [F.desc("raw_line")]
    )
    # Spark estimates a variant at 2 KB, and rescales size estimates by row width in projections but not in generators.
    # Creating variants inside the generator would underestimate the typed rows' size 100-fold and trigger a broadcast.
    parsed = deduplicated.select(
        "snapshot_id",
        "doc_id",
        F.array(F.from_json("raw_line", schema)).alias("fields"),
    )
    # With a non-outer generator, Spark would infer a filter on the array size and parse each line twice.
    return parsed.select("snapshot_id", "doc_id", F.inline_outer("fields"))
