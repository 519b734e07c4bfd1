"""Ranking, top-k and exact order statistics over grouped data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_name: str = "rang") -> DataFrame:
    """Keep at most ``k`` rows per group, numbered 1..k by ``order`` (ties cut by it).

    ``row_number`` followed by a rank filter is planned as a partial top-k before
    the shuffle (``WindowGroupLimit``), so a large group sends at most ``k`` rows per
    map task."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    return ranked.where(F.col(rank_name) <= k).withColumn(rank_name, F.col(rank_name).cast("bigint"))


def global_top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rang") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k.

    ``orderBy().limit()`` is planned as a per-partition top-k merged on one task,
    so only ``k`` rows per partition move; numbering then runs over ``k`` rows."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w).cast("bigint"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (a NULL group is a group like any other)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def weighted_median(df: DataFrame, group: list[str], value: str, weight: str,
                    buckets: int = 256) -> DataFrame:
    """Exact median per group of values given with repeat counts.

    ``df`` holds one row per (group, value) with ``weight`` occurrences.  No task
    ever orders a whole group: values are first bucketed by approximate quantile
    bounds of the group (a mergeable sketch), a per-bucket histogram locates the one
    or two buckets holding the middle positions, and only those buckets are ordered.
    Output: group columns, ``n`` (total weight) and ``median`` (mean of the two
    middle values when ``n`` is even)."""
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*group).agg(
        F.percentile_approx(value, fractions, 1000).alias("_bounds"), F.sum(weight).alias("_n"))
    bucket = F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(value)))
    rows = _null_safe_join(df, bounds, group).select(*group, value, weight, "_n", bucket.alias("_b"))
    hist = rows.groupBy(*group, "_b").agg(F.sum(weight).alias("_c"), F.first("_n").alias("_n"))
    through = F.sum("_c").over(Window.partitionBy(*group).orderBy("_b")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    low = F.floor((F.col("_n") + 1) / 2)
    high = F.floor(F.col("_n") / 2) + 1
    cum = hist.withColumn("_through", through).withColumn("_before", F.col("_through") - F.col("_c"))

    def covers(pos):
        return (F.col("_before") < pos) & (F.col("_through") >= pos)

    wanted = cum.where(covers(low) | covers(high)).select(*group, "_b", "_before")
    picked = _null_safe_join(rows, wanted, [*group, "_b"])
    running = F.col("_before") + F.sum(weight).over(
        Window.partitionBy(*group, "_b").orderBy(F.col(value).asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    located = picked.withColumn("_cum", running)
    return located.groupBy(*group).agg(
        F.first("_n").alias("n"),
        F.min(F.when(F.col("_cum") >= low, F.col(value))).alias("_low"),
        F.min(F.when(F.col("_cum") >= high, F.col(value))).alias("_high"),
    ).select(*group, F.col("n").cast("bigint").alias("n"),
             ((F.col("_low") + F.col("_high")) / 2).cast("double").alias("median"))
