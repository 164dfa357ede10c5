"""A Parquet table with one row per key that micro-batches merge into.

Rows lie in a fixed number of buckets by a hash of their key.  A batch reads the
buckets it touches, combines them with its own rows and writes each as a new
version named for the batch; readers take every bucket's latest version.  A
batch that runs again after a restart starts from the versions before it and
replaces its own, so it never counts twice.  The two latest versions of a bucket
stay; older ones that this run wrote are removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from seqlab.streaming.common import BATCH_COLUMN, read_partitioned, replace_partitions

#: Fixed for good: a stored key must be found in the bucket it was written to.
BUCKETS = 64
_KEPT_VERSIONS = 2


class KeyedTable:
    """The table in ``folder`` with columns ``schema``, keyed by ``key``.

    ``combine`` turns rows that may share a key into one row for each.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: list[str],
                 combine: Callable[[DataFrame], DataFrame]) -> None:
        self._spark, self._folder, self._schema, self._key, self._combine = spark, folder, schema, key, combine
        self._written: dict[int, list[int]] = {}

    def _versions(self) -> DataFrame:
        places = [StructField("bucket", IntegerType()), StructField(BATCH_COLUMN, LongType())]
        return read_partitioned(self._spark, self._folder, StructType([*self._schema, *places]))

    @staticmethod
    def _latest(versions: DataFrame) -> DataFrame:
        latest = versions.groupBy("bucket").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
        return versions.join(latest, ["bucket", BATCH_COLUMN], "left_semi")

    def rows(self) -> DataFrame:
        """The current row of every key."""
        return self._latest(self._versions()).select(*self._schema.names)

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Combine a batch's rows, which may repeat keys, with the stored ones."""
        added = self._combine(rows).withColumn("bucket", F.pmod(F.xxhash64(*self._key), F.lit(BUCKETS)).cast("int")).persist()
        try:
            touched = [r.bucket for r in added.select("bucket").distinct().collect()]
            if not touched:
                return
            before = self._latest(self._versions().filter(F.col("bucket").isin(touched) & (F.col(BATCH_COLUMN) < batch_id)))
            merged = self._combine(before.select(*self._schema.names).unionByName(added.select(*self._schema.names)))
            placed = merged.withColumn("bucket", F.pmod(F.xxhash64(*self._key), F.lit(BUCKETS)).cast("int"))
            replace_partitions(placed.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).repartition("bucket"),
                               self._folder, ["bucket", BATCH_COLUMN])
        finally:
            added.unpersist()
        for bucket in touched:
            self._remove_old(bucket, batch_id)

    def _remove_old(self, bucket: int, batch_id: int) -> None:
        written = self._written.setdefault(bucket, [])
        written.append(batch_id)
        while len(written) > _KEPT_VERSIONS:
            path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                f"{self._folder}/bucket={bucket}/{BATCH_COLUMN}={written.pop(0)}")
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
