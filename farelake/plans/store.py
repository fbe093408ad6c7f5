"""Tables on a shared file system: append-only partitioned tables and versioned
whole-table snapshots.

* PartitionedTable: parquet partitioned by a date column. Appends add files;
  `replace_partitions` rewrites only the partitions present in its input;
  `read_partitions` opens only the named partition folders, so a job that
  touches a few days never lists the files of the whole table. Writes are
  rebalanced on the partition column: adaptive execution splits a large day
  into several tasks and packs small days together, so each partition gets a
  few files of the advisory size instead of one file per task.
* VersionedTable: each publish writes a complete new version folder; a version
  becomes visible when Spark's commit marker (_SUCCESS) exists, and readers
  resolve the newest visible version. A reader therefore never sees an empty or
  half-written table, and nothing is overwritten in place.

Paths go through Hadoop's FileSystem API, so the same code serves local disks,
HDFS and object stores. One writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """No rows of `schema`, without a job or Python workers when it is read."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


class FileSystem:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def mark(self, path: str) -> None:
        """Creates an empty file."""
        self._fs.create(self._Path(path)).close()

    def child_dirs(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())


class PartitionedTable:
    """Append-only parquet table partitioned by one date column."""

    def __init__(self, spark: SparkSession, path: str, partition_col: str, schema: StructType | None = None,
                 sort_within: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_col = partition_col
        self.schema = schema
        self.sort_within = sort_within
        self._fs = FileSystem(spark, self.path)

    def exists(self) -> bool:
        return self._fs.exists(f"{self.path}/_SUCCESS") or bool(self.partition_values())

    def partition_values(self) -> list[str]:
        prefix = f"{self.partition_col}="
        return [d[len(prefix):] for d in self._fs.child_dirs(self.path) if d.startswith(prefix)]

    def read(self) -> DataFrame:
        if not self.exists():
            if self.schema is None:
                raise FileNotFoundError(self.path)
            return empty_table(self.spark, self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.path)

    def read_partitions(self, values) -> DataFrame:
        """The rows of the partitions whose value is in `values` (missing ones are empty)."""
        present = set(self.partition_values())
        wanted = sorted({str(v) for v in values} & present)
        if not wanted:
            if self.schema is None:
                return self.read().limit(0)
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*[f"{self.path}/{self.partition_col}={v}" for v in wanted])

    def _writer(self, df: DataFrame, observation: Observation | None = None, metrics: tuple[Column, ...] = (),
                gathered: bool = False):
        if self.schema is None:
            self.schema = df.schema
        cols = [self.partition_col, *self.sort_within]
        out = (df if gathered else df.hint("rebalance", self.partition_col)).sortWithinPartitions(*cols)
        if observation is not None:
            # on top of the written plan, so an append that adaptive execution
            # finds empty still reports its metrics (as zero)
            out = out.observe(observation, *metrics)
        return out.write.partitionBy(self.partition_col)

    def append(self, df: DataFrame, observation: Observation | None = None, metrics: tuple[Column, ...] = (),
               gathered: bool = False) -> None:
        """Add `df`'s rows; `observation` receives `metrics` over exactly the rows written.

        `gathered` rows lie together by partition already and are written where they are.
        """
        self._writer(df, observation, metrics, gathered).mode("append").parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Rewrite exactly the partitions present in `df` (dynamic overwrite)."""
        self._writer(df).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path)


class VersionedTable:
    """Whole-table snapshots in version folders; the newest committed one is current."""

    PREFIX = "version="

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._fs = FileSystem(spark, self.path)

    def versions(self) -> list[str]:
        """Committed versions, oldest first."""
        names = [d for d in self._fs.child_dirs(self.path) if d.startswith(self.PREFIX)]
        return [n for n in names if self._fs.exists(f"{self.path}/{n}/_SUCCESS")]

    def current_path(self) -> str | None:
        v = self.versions()
        return f"{self.path}/{v[-1]}" if v else None

    def read(self) -> DataFrame:
        p = self.current_path()
        if p is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(p)

    def publish(self, df: DataFrame) -> str:
        """Write `df` as the next version; it becomes current once committed."""
        target = f"{self.path}/{self.PREFIX}{self._next_names(1)[0]}"
        df.write.mode("errorifexists").parquet(target)
        return target

    def _next_names(self, count: int) -> list[str]:
        names = [d for d in self._fs.child_dirs(self.path) if d.startswith(self.PREFIX)]
        seq = 1 + max([int(n[len(self.PREFIX):].split("-")[0]) for n in names] or [0])
        return [f"{seq + i:08d}-{uuid.uuid4().hex[:8]}" for i in range(count)]

    def publish_each(self, df: DataFrame, number: str, count: int) -> None:
        """Write the next `count` versions in one job; the column `number` tells from 0 on which of them a row belongs to.

        They are committed in order once all are written.
        """
        if not count:
            return
        column, names = self.PREFIX.rstrip("="), self._next_names(count)
        rows = df.withColumn(column, F.get(F.lit(names), F.col(number))).drop(number)
        rows.repartition(column).write.mode("append").partitionBy(column).parquet(self.path)
        filled = set(self._fs.child_dirs(self.path))
        for name in names:
            target = f"{self.path}/{self.PREFIX}{name}"
            if f"{self.PREFIX}{name}" in filled:
                self._fs.mark(f"{target}/_SUCCESS")
            else:  # a version without rows still has its columns
                empty_table(self.spark, rows.drop(column).schema).write.parquet(target)
