"""Parquet stores written one micro-batch at a time.

Each batch writes a new attempt folder ``batch=<id>/attempt=<stamp>``;
readers take, per batch id, the latest attempt that completed. A batch
replayed after a failure therefore supersedes its earlier attempt instead
of adding to it, and nothing is deleted. Together with a stream's
checkpoint this gives exactly-once results on plain Parquet.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.session import list_children, path_exists


def new_attempt() -> str:
    """A folder name that sorts after every earlier attempt."""
    return f"attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def completed_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Names of the completed attempt folders under ``folder``, the oldest first."""
    names = sorted(n for n in list_children(spark, folder) if n.startswith("attempt="))
    return [name for name in names if path_exists(spark, f"{folder}/{name}/_SUCCESS")]


def latest_attempt(spark: SparkSession, folder: str) -> str | None:
    """The newest completed attempt folder under ``folder``, or None."""
    names = completed_attempts(spark, folder)
    return f"{folder}/{names[-1]}" if names else None


class BatchStore:
    """An append-only table made of per-batch folders."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_by: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by or []

    def write(self, df: DataFrame, batch_id: int) -> str:
        """Write one attempt of a batch; returns its folder."""
        path = f"{self.root}/batch={batch_id}/{new_attempt()}"
        writer = df.select(*self.schema.fieldNames()).write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)
        return path

    def completed(self) -> dict[int, str]:
        """Batch id to the folder of its latest completed attempt."""
        found = {}
        for name in list_children(self.spark, self.root):
            if name.startswith("batch="):
                attempt = latest_attempt(self.spark, f"{self.root}/{name}")
                if attempt:
                    found[int(name.split("=", 1)[1])] = attempt
        return dict(sorted(found.items()))

    def batches(self) -> list[int]:
        """Ids of the completed batches, ascending."""
        return list(self.completed())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Rows of one batch's latest completed attempt."""
        return self._read({batch_id: self.completed()[batch_id]})

    def read(self, upto: int | None = None, before: int | None = None, with_batch: bool = False) -> DataFrame:
        """Rows of completed batches with id <= ``upto`` (or < ``before``)."""
        chosen = {b: p for b, p in self.completed().items()
                  if (upto is None or b <= upto) and (before is None or b < before)}
        return self._read(chosen, with_batch)

    def _read(self, chosen: dict[int, str], with_batch: bool = False) -> DataFrame:
        fields = self.schema.fieldNames()
        if not chosen:
            empty = self.spark.createDataFrame([], self.schema)
            return empty.withColumn("batch", F.lit(None).cast("bigint")) if with_batch else empty
        # One scan over all batches, so the plan does not grow with their number.
        df = self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*chosen.values())
        return df.select(*fields, *([F.col("batch").cast("bigint").alias("batch")] if with_batch else []))


class LatestSnapshot:
    """A small table rewritten whole by each batch; readers take the latest completed one."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.store = BatchStore(spark, root, schema)

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.store.write(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        ids = [b for b in self.store.batches() if before is None or b < before]
        if not ids:
            return self.store.spark.createDataFrame([], self.store.schema)
        return self.store.read_batch(ids[-1])


def day_of(time_col: str) -> F.Column:
    return F.floor(F.col(time_col) / 86400).cast("bigint")
