"""Joins between postings and company tables, with skew handling.

A few employers post a large share of all jobs, so a plain shuffle join on the
company id sends all of one employer's postings to a single task.  Two tools
keep the work spread out:

* Reports that only need counts or sums aggregate postings per company first
  (map-side partial aggregation), so the join sees one row per company and
  group instead of one per posting.
* Joins that must emit every posting row use ``salted_join``: keys that may hold
  a large share of the rows are found with a bounded ``freqItems`` pass and counted
  exactly, their rows on the large side are spread over salt values in proportion to
  that count, and the matching rows of the small side are repeated once per salt.  At
  most ``1 / share`` keys can be hot, so they are safe to inline.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.functions.columns import to_integer

SALT = "_salt"


def company_id_of_posting(postings: DataFrame | None = None) -> Column:
    """The posting's ``company_name`` read by the integer rule (non-numeric text fails)."""
    return to_integer(F.col("company_name"), "company_name")


def hot_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """Keys that may hold at least ``share`` of the rows of ``df``.

    One pass with per-partition frequent-item counters; the answer may contain a
    few extra keys but never misses one above ``share``.  NULL keys are skipped."""
    row = df.select(key).where(F.col(key).isNotNull()).stat.freqItems([key], support=share).first()
    return [k for k in (row[0] if row else []) if k is not None]


def salts_per_key(df: DataFrame, key: str, share: float = 0.01, salts: int | None = None) -> dict:
    """How many salts each key with at least ``share`` of the rows of ``df`` needs.

    A key gets its exact share of ``salts`` (the session's shuffle partitions unless given), so
    each salt holds about as many rows as an ordinary partition.  Two passes read ``key`` alone;
    call this on a frame close to its scan, or its plan runs again up to this point."""
    candidates = hot_keys(df, key, share)
    if not candidates:
        return {}
    salts = salts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    counts = df.groupBy(F.when(F.col(key).isin(candidates), F.col(key)).alias("key")).count().collect()
    rows = sum(r["count"] for r in counts)
    return {r["key"]: max(2, math.ceil(salts * r["count"] / rows)) for r in counts
            if r["key"] is not None and r["count"] >= share * rows}


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                hot: dict | None = None, salts: int | None = None,
                share: float = 0.01) -> DataFrame:
    """Equi-join ``big`` and ``small`` on ``key`` with hot keys of ``big`` spread out.

    ``hot`` is the result of ``salts_per_key``, found on ``big`` itself unless given.
    ``how`` is ``inner`` or ``left`` (rows of ``big`` are never duplicated or lost by
    salting: each goes to exactly one salt, and every salt sees all matching rows of
    ``small``).  NULL keys match nothing, as in any equi-join."""
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = salts_per_key(big, key, share, salts) if hot is None else hot
    if not hot:
        return big.join(small, on=key, how=how)
    ways = F.coalesce(F.create_map(*[F.lit(v) for pair in hot.items() for v in pair])[F.col(key)], F.lit(1))
    row_hash = F.xxhash64(*[F.col(c) for c in _salt_columns(big)])
    big_salted = big.withColumn(SALT, F.pmod(row_hash, ways).cast("int"))
    small_salted = small.withColumn(SALT, F.explode(F.sequence(F.lit(0), ways - 1)))
    return big_salted.join(small_salted, on=[key, SALT], how=how).drop(SALT)


def _salt_columns(df: DataFrame) -> list[str]:
    """Columns whose hash picks a row's salt: the fixed-width ones (ids, numbers,
    times), so long texts are not hashed; every column when there are none.  The
    salt depends only on the row's content, so a retried task salts it the same way."""
    fixed = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)
    chosen = [f.name for f in df.schema.fields if isinstance(f.dataType, fixed)]
    return chosen or df.columns


def keyed_postings(postings: DataFrame, columns: list[str]) -> DataFrame:
    """Postings with a ``company_id`` column, dropping those with no company."""
    return (
        postings.select(*columns, company_id_of_posting().alias("company_id"))
        .where(F.col("company_id").isNotNull())
    )


def postings_with_industry(postings: DataFrame, industries: DataFrame,
                           columns: tuple[str, ...] = ("job_id", "title", "med_salary",
                                                       "formatted_work_type"),
                           hot: dict | None = None) -> DataFrame:
    """Every posting paired with each industry row of its company (many-to-many).

    Postings with no or an unknown company drop out; repeated postings and repeated
    industry rows repeat the pair.  Output: the posting ``columns`` plus
    ``company_id`` and ``industry``."""
    left = keyed_postings(postings, list(columns))
    right = industries.select("company_id", "industry").where(F.col("company_id").isNotNull())
    return salted_join(left, right, "company_id", hot=hot)


def postings_with_company(postings: DataFrame, companies: DataFrame,
                          posting_columns: tuple[str, ...] = ("job_id", "title"),
                          company_columns: tuple[str, ...] = ("name", "company_size", "state", "city"),
                          hot: dict | None = None) -> DataFrame:
    """Every posting paired with each company row of its company id."""
    left = keyed_postings(postings, list(posting_columns))
    right = companies.select("company_id", *company_columns).where(F.col("company_id").isNotNull())
    return salted_join(left, right, "company_id", hot=hot)


def industry_totals(postings: DataFrame, industries: DataFrame, measures: dict[str, Column],
                    posting_columns: tuple[str, ...] = (), keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum additive per-posting ``measures`` over posting-industry pairs, per industry.

    Equivalent to summing over ``postings_with_industry`` rows, but postings are first
    aggregated per company (and ``keys``), so the join sees one row per company group
    and the largest employers cost no more than any other company.  Each measure must
    be a non-NULL number per posting row.  Output: ``industry``, ``keys``, measures."""
    needed = sorted(set(posting_columns) | set(keys))
    keyed = keyed_postings(postings, needed)
    per_company = keyed.groupBy("company_id", *keys).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()])
    links = industries.select("company_id", "industry").where(F.col("company_id").isNotNull())
    return per_company.join(links, "company_id").groupBy("industry", *keys).agg(
        *[F.sum(name).alias(name) for name in measures])
