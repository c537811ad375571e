"""Orderings shared by the reports: global ranks, top-k lists and top-k per group.

Tag rankings order by count descending, ties by the key ascending in byte order (Spark
compares strings by their UTF-8 bytes), so every ranking is total and repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Row ids from monotonically_increasing_id carry the partition index above this bit.
_PARTITION_SHIFT = 1 << 33


def by_count(count: str = "count", key: str = "hashtag") -> list[Column]:
    return [F.col(count).desc(), F.col(key).asc()]


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..n.

    Spark plans ``orderBy().limit(k)`` as a per-partition top-k merged once, so only
    ``k`` rows per task travel; the rank is then computed over at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, k: int, group: list[str], order: list[Column], rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with ``rank`` 1..n per group.

    A rank filter over a window lets Spark keep only ``k`` rows per group on each task
    before the shuffle (a group limit), so a hot group does not flood one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def global_rank(df: DataFrame, order: list[Column], rank: str = "rank") -> DataFrame:
    """Every row with its 1-based position in a total ``order``.

    A window without partitions would move every row into one task.  Instead the rows
    are range-partitioned and sorted, checkpointed so both passes see the same
    partitions, and each row's position is its partition's offset (from a table with
    one row per partition) plus its place inside the partition.
    """
    ordered = df.orderBy(*order).checkpoint(eager=True)
    ordered = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.col("_part").cast("long") * _PARTITION_SHIFT
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    # One row per partition of the sort: its size is bounded by the partition count.
    ranked = ordered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank, F.col("_offset") + F.col("_pos") + 1).drop(
        "_part", "_pos", "_offset"
    )


def global_running_sum(
    df: DataFrame, order: list[Column], weight: str, name: str = "running"
) -> tuple[DataFrame, int]:
    """Every row with the running sum of ``weight`` in a total ``order``, and the total.

    As in ``global_rank``: the rows are range-partitioned and checkpointed, each
    partition sums its own rows in order, and a table with one row per partition
    supplies the offsets.
    """
    ordered = df.orderBy(*order).checkpoint(eager=True).withColumn("_part", F.spark_partition_id())
    sizes = ordered.groupBy("_part").agg(F.sum(weight).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    total = sizes.agg(F.coalesce(F.sum("_sum"), F.lit(0))).first()[0]
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ordered.withColumn("_inside", F.sum(weight).over(inside))
    # One row per partition of the sort: its size is bounded by the partition count.
    out = summed.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_inside"))
    return out.drop("_part", "_offset", "_inside"), int(total)


def nearest_rank_quantiles(values: DataFrame, column: str, percents: dict[str, int]) -> DataFrame:
    """One row: ``n`` and, per name, the smallest value with at least that percent of
    values at or below it (NULL when there are no values).  Exact, with integer ranks."""
    counted = values.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    cumulative, total = global_running_sum(counted, [F.col(column).asc()], "_n", "_cum")
    aggs = [F.lit(total).cast("long").alias("n")]
    for name, pct in percents.items():
        need = (pct * total + 99) // 100
        aggs.append(F.min(F.when(F.col("_cum") >= need, F.col(column))).alias(name))
    return cumulative.agg(*aggs)


def global_prefix_max(df: DataFrame, order: list[Column], column: str, name: str = "prefix_max") -> DataFrame:
    """Every row with the maximum of ``column`` over all strictly earlier rows in a
    total ``order`` (NULL for the first), computed like ``global_running_sum``."""
    ordered = df.orderBy(*order).checkpoint(eager=True).withColumn("_part", F.spark_partition_id())
    tops = ordered.groupBy("_part").agg(F.max(column).alias("_top"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tops.select("_part", F.max("_top").over(before).alias("_prev"))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sort: its size is bounded by the partition count.
    out = ordered.withColumn("_in", F.max(column).over(inside)).join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.greatest("_prev", "_in")).drop("_part", "_prev", "_in")
