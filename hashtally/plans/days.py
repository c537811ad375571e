"""Tables stored by day, of which a correction rewrites only some days.

The rows of a day lie under ``data/day=<day>/version=<v>``, and the list of current versions,
one row per day, is written anew with every change.  Readers go by the last list, so a change
is seen whole or not at all, days that it doesn't touch keep their files, and what a failed
job wrote is never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hashtally.plans.storage import new_version_path, read_version, record_current, current_version

# How a NULL day is called in a folder name.
NULL_DAY = "__HIVE_DEFAULT_PARTITION__"


def _day_names(df: DataFrame) -> list[str]:
    """The distinct days as folders call them: a list as long as the calendar, not the table."""
    return [r[0] for r in df.select(F.coalesce(F.col("day").cast("string"), F.lit(NULL_DAY))).distinct().collect()]


def current_days(spark: SparkSession, root: str, table: str) -> dict[str, str]:
    """The current version of every day of ``table``."""
    listed = current_version(spark, root, table)
    return {} if listed is None else {r["name"]: r["version"] for r in read_version(spark, listed).collect()}


def replace_days(df: DataFrame, root: str, table: str, touched: DataFrame | None = None) -> None:
    """Put ``df`` in place of the ``touched`` days of ``table``, or of the whole table.

    ``df`` holds all rows of those days, and a day without rows is removed.  If the write
    fails, the table stays as it was.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    data = f"{root.rstrip('/')}/{table}/data"
    df.withColumn("version", F.lit(version)).hint("rebalance", "day").write.mode("append").partitionBy("day", "version").parquet(data)
    try:
        written = _day_names(spark.read.option("basePath", data).parquet(f"{data}/day=*/version={version}"))
    except AnalysisException as nothing:
        if nothing.getCondition() != "PATH_NOT_FOUND":
            raise
        written = []
    days = {} if touched is None else current_days(spark, root, table)
    for day in [] if touched is None else _day_names(touched):
        days.pop(day, None)
    days |= dict.fromkeys(written, version)
    listed = new_version_path(root, table)
    rows = spark.createDataFrame(list(days.items()), "name string, version string")
    rows.coalesce(1).write.parquet(listed)
    record_current(spark, root, table, listed, rows.schema)


def read_days(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """``table`` as it stands, with the columns of ``schema``, ``day`` among them."""
    data = f"{root.rstrip('/')}/{table}/data"
    folders = [f"{data}/day={day}/version={version}" for day, version in current_days(spark, root, table).items()]
    if not folders:
        return spark.createDataFrame([], schema)
    wide = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
    return spark.read.schema(wide).option("basePath", data).parquet(*folders).select(*schema.names)
