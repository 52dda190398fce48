"""Product analytics exports: gzipped JSON Lines, partitioned by project and upload day."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.delimited import TIMESTAMP_FORMAT
from tallyhouse.sources.exports import LINES_PER_FILE
from tallyhouse.sources.paths import StoragePath
from tallyhouse.sources.raw import SCHEMAS


@dataclass(frozen=True)
class EventExports:
    """Reader and writer for the event exports under ``root``."""

    root: StoragePath

    def write(self, events: DataFrame) -> None:
        partition_cols = ["source_project", "upload_day"]
        rebalanced = events.withColumn("upload_day", F.to_date("upload_time")).hint(
            "rebalance", *partition_cols
        )
        writer = rebalanced.write.partitionBy(*partition_cols).option(
            "maxRecordsPerFile", LINES_PER_FILE
        )
        writer.json(self.root.uri, compression="gzip", timestampFormat=TIMESTAMP_FORMAT)

    def projects(self) -> list[str]:
        return list(self.root.partitions("source_project"))

    def read(self, days_by_project: dict[str, Iterable[date]]) -> DataFrame:
        """Read the given upload days, taking ``source_project`` from the partition path. Missing days are skipped."""
        project_partitions = self.root.partitions("source_project")
        paths = []
        for project, days in days_by_project.items():
            day_partitions = project_partitions[project].partitions("upload_day")
            paths += [
                day_partitions[day.isoformat()].uri
                for day in days
                if day.isoformat() in day_partitions
            ]
        spark = self.root.spark
        schema = SCHEMAS["product_events"]
        if not paths:
            return spark.createDataFrame([], schema)
        reader = spark.read.schema(schema).option("basePath", self.root.uri)
        return (
            reader.json(paths, mode="FAILFAST")
            .drop("upload_day")
            .fillna({"source_project": ""})
        )
