"""Tables that are replaced together, and readers that always see a complete version of them.

Every version of a table is a folder of its own below the table's.  A version counts only once its
name has been added to the log beside them, which is a single small write after all tables are
complete.  Readers look the newest name up each time, so a view made once shows version after
version, never a half-written one, and the version before stays readable.  One writer is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.sources.tables import is_complete, path_exists


class Published:
    """Versions of several tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = f"{self.root}/versions"

    def folder(self, table: str, version: str) -> str:
        # The prefix keeps Spark from reading a version's name as a number or date.
        return f"{self.root}/{table}/version=v-{version}"

    def write(self, table: str, version: str, df: DataFrame, *partitions: str) -> None:
        """Write one table of a version, unless an earlier run has completed it."""
        if not is_complete(self.spark, self.folder(table, version)):
            df.write.mode("overwrite").partitionBy(*partitions).parquet(self.folder(table, version))

    def newest(self) -> tuple[int, str | None]:
        """The number of publications so far and the name of the last."""
        if not path_exists(self.spark, self.log):
            return 0, None
        last = self.spark.read.schema("number long, version string").parquet(self.log).orderBy("number", ascending=False).first()
        return (last.number, last.version.removeprefix("v-")) if last else (0, None)

    def publish(self, version: str) -> None:
        """Make a complete version the one that readers see; publishing it again changes nothing."""
        number, newest = self.newest()
        if newest != version:
            row = self.spark.createDataFrame([(number + 1, f"v-{version}")], "number long, version string")
            row.coalesce(1).write.mode("append").parquet(self.log)

    def relation(self, table: str) -> str:
        """SQL for the table's rows in the newest version; only that version's folder is read."""
        newest = f"(SELECT max_by(version, number) FROM parquet.`{self.log}`)"
        return f"(SELECT * EXCEPT (version) FROM parquet.`{self.root}/{table}` WHERE version = {newest})"

    def read(self, table: str) -> DataFrame:
        return self.spark.sql(f"SELECT * FROM {self.relation(table)}")
