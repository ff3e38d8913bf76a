"""Layer tables stored as Parquet folders under one root, plus single-file CSV exports."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..columns import BRONZE_COLUMNS, BRONZE_SCHEMA

VERSION = "version bigint, folder string"


class TableStore:
    """Named tables under ``root``, each a Parquet folder.

    Replacing a table writes its new version beside the stored one and then
    switches a pointer, a small table of its own. A write that stops midway leaves
    the old rows in place, and who still reads the old version can finish.
    Replaced versions stay until ``discard_replaced``. One job at a time may write to a table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: dict[str, list[str]] = {}  # folders of the versions that this object wrote
        self.database = "churnwise_" + hashlib.md5(root.encode("utf-8")).hexdigest()[:12]

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _current(self, name: str) -> tuple[int, str]:
        """Number and folder of the version in use; 0 and the plain name for a table never replaced."""
        try:
            known = self.spark.read.schema(VERSION).parquet(self.path(f"{name}.current"))
        except AnalysisException:
            return 0, name
        return known.orderBy(F.desc("version")).first() or (0, name)

    def location(self, name: str) -> str:
        """The folder of the table's current version."""
        return self.path(self._current(name)[1])

    def _replace(self, name: str, write: Callable[[str], None]) -> None:
        """Let ``write`` fill the folder of a new version, then let readers use it."""
        version = self._current(name)[0] + 1
        folder = f"{name}_{version:06d}_{uuid.uuid4().hex[:8]}"  # an interrupted attempt may have left the same number
        self._written.setdefault(name, []).append(folder)
        write(folder)
        self.spark.createDataFrame([(version, folder)], VERSION).coalesce(1).write.mode("append").parquet(self.path(f"{name}.current"))
        if "/" not in name and self.spark.catalog.tableExists(f"{self.database}.{name}"):
            self.publish(name)

    def discard_replaced(self, name: str) -> None:
        """Delete the table's replaced versions that this object wrote; those of earlier runs stay."""
        current, jvm = self._current(name)[1], self.spark._jvm
        for folder in self._written.get(name, []):
            if folder != current:
                path = jvm.org.apache.hadoop.fs.Path(self.path(folder))
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._written[name] = [current] if current in self._written.get(name, []) else []

    def publish(self, name: str) -> str:
        """Name the table in the catalog, for all sessions of the application; later versions follow. Returns the name."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS SELECT * FROM parquet.`{self.location(name)}`")
        return f"{self.database}.{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.location(name)).schema
        except AnalysisException:
            return False
        return True

    def overwrite(self, name: str, df: DataFrame, partition_by=()) -> None:
        self._replace(name, lambda folder: df.write.partitionBy(*partition_by).parquet(self.path(folder)))

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by) -> None:
        """Replace only the partitions present in ``df``."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.location(name)))

    def create_if_absent(self, name: str, schema: T.StructType) -> None:
        """Declare an empty, typed table unless one already exists."""
        if not self.exists(name):
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name))

    def create_as_select(self, name: str, df: DataFrame, replace: bool = True) -> None:
        """Store a query result: replace the table, or keep an existing one untouched."""
        if replace or not self.exists(name):
            self.overwrite(name, df)

    def save_bucketed(self, name: str, df: DataFrame, key: str, buckets: int, placed: bool = False) -> None:
        """Replace a table stored in ``buckets`` hash buckets of ``key``, sorted by it.

        Tables bucketed the same way join on ``key`` without a shuffle. The rows
        are first hash-partitioned exactly as the buckets are, so each task
        writes a single bucket file. ``placed`` says that they are so already, as
        after an aggregate by ``key``.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        self._replace(name, lambda folder: (
            (df if placed else df.repartition(buckets, key)).write.format("parquet").bucketBy(buckets, key).sortBy(key)
            .option("path", self.path(folder)).saveAsTable(f"{self.database}.{folder}")))

    def read_bucketed(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{self._current(name)[1]}")

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.location(name))

    def read(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.location(name))

    # Bronze layout: partitioned by _source_file
    def write_bronze(self, name: str, bronze: DataFrame, replace_all: bool = True) -> None:
        if replace_all:
            self.overwrite(name, bronze.select(*BRONZE_COLUMNS), partition_by=["_source_file"])
        else:
            self.overwrite_partitions(name, bronze.select(*BRONZE_COLUMNS), ["_source_file"])

    def read_bronze(self, name: str) -> DataFrame:
        # the explicit schema keeps file names as text (no partition type inference)
        return self.read(name, BRONZE_SCHEMA).select(*BRONZE_COLUMNS)


def write_single_csv(sorted_rows: DataFrame, folder: str) -> str:
    """Write rows, already in their final order, as exactly one CSV file with a header.

    Fields with a comma, quote or line break are quoted and quotes are doubled;
    null is an empty field. The sort runs in parallel upstream; only the final
    write, which by definition produces one file, is a single task.
    Returns the path of the written file.
    """
    (sorted_rows.coalesce(1).write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .csv(folder))
    listing = (sorted_rows.sparkSession.read.format("binaryFile").option("pathGlobFilter", "*.csv")
               .load(folder).select("path"))
    parts = [r["path"] for r in listing.collect()]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV file in {folder}, found {len(parts)}")
    return parts[0]


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back in file order; ``position`` is the data line number."""
    df = (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
          .option("multiLine", True).option("nullValue", "").csv(path))
    # an unsplittable single file is read by one task, in file order
    return df.withColumn("position", (F.monotonically_increasing_id() + 1).cast("bigint"))
