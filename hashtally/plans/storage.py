"""Publishing tables as immutable versions.

Each write goes to a new version folder under the table's root.  Only after the write
has fully succeeded does the catalog name point at it (a view replaced in one catalog
update), so readers see either the old or the new content, never a mix, and a
failed job leaves the previous version in place.  Old versions are kept; the job never
deletes a folder it did not make in the same run.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hashtally.session import prepare

DEFAULT_DATABASE = "hashtally"


@dataclass(frozen=True)
class Layout:
    """How a version is laid out: partition columns, a rebalance key that lets adaptive
    execution split hot partitions, and the sort order within each file."""

    partition_by: tuple[str, ...] = ()
    rebalance_by: tuple[str, ...] = ()
    range_by: tuple[str, ...] = ()
    sort_within: tuple[str, ...] = ()


def new_version_path(root: str, table: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{table}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def laid_out(df: DataFrame, layout: Layout) -> DataFrame:
    if layout.range_by:
        df = df.repartitionByRange(*layout.range_by)
    elif layout.rebalance_by:
        df = df.hint("rebalance", *layout.rebalance_by)
    if layout.sort_within:
        df = df.sortWithinPartitions(*layout.sort_within)
    return df


def write_version(df: DataFrame, path: str, layout: Layout, fmt: str = "parquet") -> None:
    writer = laid_out(df, layout).write.mode("errorifexists").format(fmt)
    if layout.partition_by:
        writer = writer.partitionBy(*layout.partition_by)
    writer.save(path)


def point_table(spark: SparkSession, name: str, path: str, schema: T.StructType, fmt: str = "parquet") -> None:
    """Create the database if absent and make ``name`` read the version at ``path``.

    The name is a catalog view over the version folder.  Replacing a view is a single
    catalog update, so a reader sees the old version or the new one; a table whose
    location is moved would keep the old version's partition entries.  Partition
    discovery on the folder still prunes ``day`` filters.
    """
    database = name.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    try:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {fmt}.`{path}`")
    except AnalysisException as nothing:  # a version without rows may have no files to take columns from
        if nothing.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        columns = ", ".join(f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in schema)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} WHERE false")


def _notes(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    try:
        return prepare(spark).read.parquet(f"{root.rstrip('/')}/{table}/published")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def record_current(spark: SparkSession, root: str, table: str, path: str, schema: T.StructType,
                   fmt: str = "parquet") -> None:
    """Note ``path`` as the current version of ``table`` with its columns, for later sessions."""
    noted = spark.range(1).select(
        F.lit(path).alias("path"), F.lit(schema.json()).alias("columns"), F.lit(fmt).alias("format"),
        F.current_timestamp().alias("published_at"))
    noted.write.mode("append").parquet(f"{root.rstrip('/')}/{table}/published")


def current_version(spark: SparkSession, root: str, table: str) -> str | None:
    """The version of ``table`` that was published last, in whatever session."""
    noted = _notes(spark, root, table)
    return None if noted is None else noted.agg(F.max_by("path", "published_at")).first()[0]


def open_table(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """``table`` as it was published last, in whatever session; None if it doesn't exist."""
    noted = _notes(spark, root, table)
    if noted is None:
        return None
    last = noted.agg(F.max_by(F.struct("path", "columns", "format"), "published_at").alias("v")).first()["v"]
    schema = T.StructType.fromJson(json.loads(last["columns"]))
    return read_version(spark, last["path"], schema, last["format"])


def create_table(spark: SparkSession, root: str, table: str, schema: T.StructType, layout: Layout = Layout(),
                 database: str = DEFAULT_DATABASE) -> None:
    """Create an empty table if there is none of that name under ``root``."""
    if current_version(spark, root, table) is None:
        publish(spark.createDataFrame([], schema), root, table, layout, database=database)


def attach_tables(spark: SparkSession, root: str, tables: list[str], database: str = DEFAULT_DATABASE) -> None:
    """Give the tables under ``root`` their names in this session's catalog, as earlier
    sessions had them."""
    for table in tables:
        path, opened = current_version(spark, root, table), open_table(spark, root, table)
        if opened is not None:
            point_table(spark, f"{database}.{table}", path, opened.schema)


def publish(
    df: DataFrame,
    root: str,
    table: str,
    layout: Layout = Layout(),
    fmt: str = "parquet",
    database: str = DEFAULT_DATABASE,
) -> str:
    """Write ``df`` as a new version of ``database.table`` and make it current.

    The version is also noted beside the data, so later sessions find it by ``root``.
    Returns the version folder.  If the write fails, the exception propagates and the
    table still points at its previous version.
    """
    spark = prepare(df.sparkSession)
    path = new_version_path(root, table)
    write_version(df, path, layout, fmt)
    point_table(spark, f"{database}.{table}", path, df.schema, fmt)
    record_current(spark, root, table, path, df.schema, fmt)
    return path


def read_version(spark: SparkSession, path: str, df_schema=None, fmt: str = "parquet") -> DataFrame:
    reader = prepare(spark).read.format(fmt)
    if df_schema is not None:
        reader = reader.schema(df_schema)
    return reader.load(path)


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the job on a NULL in any of ``columns``; checked while the rows stream by."""
    checks: list[Column] = []
    for c in df.columns:
        col = F.col(c)
        if c in columns:
            col = F.when(col.isNull(), F.raise_error(F.lit(f"NULL in required column {c}"))).otherwise(col)
        checks.append(col.alias(c))
    return df.select(*checks)
