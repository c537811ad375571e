"""Reading document tables and keeping intermediate ones where every executor can read them."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashtally.session import keep, prepare
from hashtally.sources.tables import table_path

#: Bytes of text that one Arrow batch gives to Python at most, besides its last row.
ARROW_BATCH_BYTES = 4 << 20
_SOURCES = str(Path(__file__).resolve().parents[2])


def by_bytes(spark: SparkSession) -> SparkSession:
    """Let Arrow batches end by their bytes, so that long texts don't make large batches.

    Python workers on this machine also find the library where this process found it; a
    cluster gets it installed or by ``--py-files``.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", _SOURCES)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    return prepare(spark)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return by_bytes(spark).read.parquet(table_path(folder, name))


def drawn(rows: DataFrame, by: str, wanted: int, total: int) -> DataFrame:
    """About ``wanted`` of ``total`` rows, those whose ``by`` has a low hash.

    Every task picks its own, so neither a task nor the driver sees many more than wanted.
    """
    scale = 1 << 40
    return rows.where(F.pmod(F.xxhash64(F.lit("drawn"), by), F.lit(scale)) < scale * wanted // max(total, wanted, 1))


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until ``rows`` has no such column."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name
