"""Exactly-once outputs of ``foreachBatch`` micro-batches.

A micro-batch writes each of its outputs under ``<root>/<name>/epoch=<n>/attempt=<id>``
with an attempt id new to that call, then appends ``(epoch, attempt)`` to the commit
log.  Readers keep, for each epoch, only its first committed attempt.  A micro-batch
that fails before committing leaves nothing visible, and one that is run again after
committing (Spark replays the last micro-batch after a stop) is skipped, so every
micro-batch counts once and no attempt overwrites another's files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"
COMMIT_SCHEMA = "epoch bigint, attempt string, committed_at timestamp"


class EpochLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        spark.createDataFrame([], COMMIT_SCHEMA).write.mode("append").parquet(self._path(COMMITS))

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed(self) -> DataFrame:
        """``epoch, attempt``: the first committed attempt of each epoch."""
        log = self.spark.read.parquet(self._path(COMMITS))
        first = log.groupBy("epoch").agg(F.min(F.struct("committed_at", "attempt")).alias("c"))
        return first.select("epoch", F.col("c.attempt").alias("attempt"))

    def is_committed(self, epoch: int) -> bool:
        return self.committed().where(F.col("epoch") == epoch).limit(1).count() > 0

    def new_attempt(self) -> str:
        return f"a{uuid.uuid4().hex}"

    def write(self, df: DataFrame, name: str, epoch: int, attempt: str) -> None:
        df.write.mode("errorifexists").parquet(f"{self._path(name)}/epoch={epoch}/attempt={attempt}")

    def commit(self, epoch: int, attempt: str) -> None:
        row = [(epoch, attempt, dt.datetime.now(dt.timezone.utc))]
        self.spark.createDataFrame(row, COMMIT_SCHEMA).write.mode("append").parquet(self._path(COMMITS))

    def read(self, name: str, schema: str) -> DataFrame:
        """All committed rows of output ``name`` with their ``epoch``."""
        try:
            rows = self.spark.read.option("basePath", self._path(name)).parquet(f"{self._path(name)}/epoch=*/attempt=*")
        except AnalysisException:
            return self.spark.createDataFrame([], schema + ", epoch bigint")
        kept = rows.join(self.committed(), ["epoch", "attempt"], "left_semi")
        return kept.drop("attempt")

    def latest(self, name: str, schema: str) -> DataFrame:
        """The rows of output ``name`` that the last committed micro-batch wrote."""
        last = self.committed().orderBy(F.col("epoch").desc()).first()
        if last is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self._path(name)}/epoch={last.epoch}/attempt={last.attempt}")


def run_available(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Run ``handler(batch, epoch)`` over everything available, then stop."""
    query = (
        stream.writeStream.outputMode(mode).foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def table_glob(folder: str, name: str) -> str:
    """A glob naming exactly the table file ``name``: file streams read globs or folders."""
    return f"{folder.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
