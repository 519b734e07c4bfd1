"""Company reports: largest posters, headcount history, profiles and name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators import joins
from jobscope.operators.clean import with_typed_duckdb
from jobscope.operators.ranking import global_top_k
from jobscope.operators.text import industry_form, speciality_form
from jobscope.sources.store import materialize


def _company_names(companies: DataFrame) -> DataFrame:
    """One name per non-NULL company id (a non-NULL one when any row has it)."""
    return companies.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.min("name").alias("name"))


def posting_counts_by_company(postings: DataFrame) -> DataFrame:
    """(company_id, nb_offres): posting rows per company id read from company_name."""
    return joins.keyed_postings(postings, []).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("nb_offres"))


def top_companies_by_postings(postings: DataFrame, companies: DataFrame, k: int = 20) -> DataFrame:
    """The k company ids with the most posting rows, ranked, with a name where known.

    Only the winners' rows of ``companies`` are grouped for names; the k winners are few
    enough to broadcast, and written once as both joins read them."""
    top = materialize(global_top_k(posting_counts_by_company(postings),
                                   [F.col("nb_offres").desc(), F.col("company_id").asc()], k), "top-companies")
    winners = companies.join(F.broadcast(top.select("company_id")), "company_id", "left_semi")
    named = top.join(_company_names(winners), "company_id", "left")
    return named.select("company_id", F.col("nb_offres").cast("bigint"), "rang", "name")


def _snapshot_order(prefix: str = "") -> list:
    return [F.col(f"{prefix}time_recorded"), F.col(f"{prefix}employee_count"),
            F.col(f"{prefix}follower_count")]


def latest_company_headcount(counts: DataFrame) -> DataFrame:
    """Each company's latest snapshot (latest time, then greatest counts; NULLs lowest)."""
    best = F.max(F.struct(*_snapshot_order()))
    agg = counts.groupBy("company_id").agg(best.alias("s"), F.count(F.lit(1)).alias("snapshots"))
    return agg.select("company_id", "s.time_recorded", "s.employee_count", "s.follower_count",
                      F.col("snapshots").cast("bigint"))


def company_growth(counts: DataFrame) -> DataFrame:
    """Headcount change between each company's first and last snapshot, for companies
    with at least two distinct recording times."""
    emp, fol = F.col("employee_count"), F.col("follower_count")
    # Earliest time first; among equal times the greatest counts (NULL lowest) win.
    first_key = F.struct(F.col("time_recorded"), emp.isNull(), -emp, fol.isNull(), -fol)
    agg = counts.groupBy("company_id").agg(
        F.max(F.struct(*_snapshot_order())).alias("last"),
        F.min_by(F.struct("time_recorded", "employee_count"),
                 F.when(F.col("time_recorded").isNotNull(), first_key)).alias("first"),
        F.count_distinct("time_recorded").alias("times"),
    ).where(F.col("times") >= 2)
    growth = F.col("last.employee_count") - F.col("first.employee_count")
    rate = F.when((F.col("first.employee_count") != 0) & growth.isNotNull(),
                  growth / F.col("first.employee_count"))
    return agg.select(
        "company_id",
        F.col("first.time_recorded").alias("first_time"),
        F.col("first.employee_count").alias("first_count"),
        F.col("last.time_recorded").alias("last_time"),
        F.col("last.employee_count").alias("last_count"),
        growth.cast("bigint").alias("growth"),
        rate.cast("double").alias("growth_rate"),
    )


def headcount_at_posting(postings: DataFrame, counts: DataFrame) -> DataFrame:
    """As-of join: for every posting row with a company, the company's snapshot last
    recorded at or before the listing time (latest time, then greatest counts).

    Each company's snapshots are gathered into one history, a few values per recording time,
    which meets the company's postings in a single join (salted for large employers); every
    posting then picks its snapshot from the history, so no posting is repeated per snapshot."""
    keyed = joins.keyed_postings(postings, ["job_id", "listed_time"])
    history = (counts.where("company_id IS NOT NULL AND time_recorded IS NOT NULL")
               .groupBy("company_id", "time_recorded").agg(F.max(F.struct(*_snapshot_order())).alias("s"))
               .groupBy("company_id").agg(F.collect_list("s").alias("history")))
    joined = joins.salted_join(keyed, history, "company_id", how="left")
    last = F.array_max(F.filter("history", lambda s: s["time_recorded"] <= F.col("listed_time")))
    return joined.withColumn("s", last).select(
        "job_id", "company_id", "listed_time",
        F.col("s.time_recorded").alias("snapshot_time"), F.col("s.employee_count").alias("employee_count"))


def company_profiles(companies: DataFrame, industries: DataFrame, specialities: DataFrame,
                     counts: DataFrame, postings: DataFrame) -> DataFrame:
    """One row per company id: a name, sorted distinct industries and specialities,
    latest headcount and posting rows.  Every side is aggregated per company id, so
    the joins line up on one partitioning."""
    def sorted_set(df: DataFrame, column: str, alias: str) -> DataFrame:
        return df.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
            F.array_sort(F.collect_set(column)).alias(alias))

    base = _company_names(companies)
    out = (base
           .join(sorted_set(industries, "industry", "industries"), "company_id", "left")
           .join(sorted_set(specialities, "speciality", "specialities"), "company_id", "left")
           .join(latest_company_headcount(counts).select("company_id", "employee_count"),
                 "company_id", "left")
           .join(posting_counts_by_company(postings), "company_id", "left"))
    empty = F.array().cast("array<string>")
    return out.select(
        "company_id", "name",
        F.coalesce("industries", empty).alias("industries"),
        F.coalesce("specialities", empty).alias("specialities"),
        "employee_count",
        F.coalesce(F.col("nb_offres"), F.lit(0)).cast("bigint").alias("nb_offres"),
    )


def speciality_counts(specialities: DataFrame) -> DataFrame:
    """Companies and raw spellings per speciality normal form (trimmed, lower-cased)."""
    rows = specialities.where(F.col("speciality").isNotNull()).select(
        "company_id", "speciality", speciality_form("speciality").alias("form"))
    return rows.groupBy("form").agg(
        F.count_distinct("company_id").alias("companies"),
        F.count_distinct("speciality").alias("spellings"),
    ).select(F.col("form").alias("speciality"), "companies", "spellings")


def industry_name_variants(industries: DataFrame) -> DataFrame:
    """Industry spellings grouped under one normal form, with distinct companies."""
    rows = industries.where(F.col("industry").isNotNull()).select(
        "company_id", "industry", industry_form("industry").alias("form"))
    return rows.groupBy("form").agg(
        F.array_sort(F.collect_set("industry")).alias("spellings"),
        F.count_distinct("company_id").alias("companies"),
    ).select(F.col("form").alias("industry"), "spellings", "companies")


# Reference SQL (DuckDB) over views named like the input tables ------------------

_COMPANY_ID = "CAST(CAST(trim(company_name) AS DECIMAL(38,0)) AS BIGINT)"

TOP_COMPANIES_BY_POSTINGS_DUCKDB = with_typed_duckdb(jp="job_postings", c="companies") + f"""
, counts AS (SELECT {_COMPANY_ID} AS company_id, count(*) AS nb_offres FROM jp
             WHERE company_name IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY nb_offres DESC, company_id ASC) AS rang FROM counts)
SELECT r.company_id, r.nb_offres, r.rang, (SELECT min(name) FROM c WHERE c.company_id = r.company_id) AS name
FROM ranked r WHERE rang <= 20"""

LATEST_COMPANY_HEADCOUNT_DUCKDB = with_typed_duckdb(ec="employee_counts") + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY time_recorded DESC NULLS LAST,
                 employee_count DESC NULLS LAST, follower_count DESC NULLS LAST) AS r,
                 count(*) OVER (PARTITION BY company_id) AS snapshots FROM ec)
SELECT company_id, time_recorded, employee_count, follower_count, snapshots FROM ranked WHERE r = 1"""

COMPANY_GROWTH_DUCKDB = with_typed_duckdb(ec="employee_counts") + """
, last_ AS (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY time_recorded DESC NULLS LAST,
                 employee_count DESC NULLS LAST, follower_count DESC NULLS LAST) AS r FROM ec),
first_ AS (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY time_recorded ASC,
                 employee_count DESC NULLS LAST, follower_count DESC NULLS LAST) AS r
           FROM ec WHERE time_recorded IS NOT NULL),
times AS (SELECT company_id FROM ec GROUP BY 1 HAVING count(DISTINCT time_recorded) >= 2)
SELECT t.company_id, f.time_recorded AS first_time, f.employee_count AS first_count,
       l.time_recorded AS last_time, l.employee_count AS last_count,
       l.employee_count - f.employee_count AS growth,
       CASE WHEN f.employee_count <> 0 THEN (l.employee_count - f.employee_count) / f.employee_count END
         AS growth_rate
FROM times t JOIN first_ f ON f.company_id = t.company_id AND f.r = 1
JOIN last_ l ON l.company_id = t.company_id AND l.r = 1"""

HEADCOUNT_AT_POSTING_DUCKDB = with_typed_duckdb(jp="job_postings", ec="employee_counts") + f"""
, p AS (SELECT row_number() OVER () AS rid, job_id, {_COMPANY_ID} AS company_id, listed_time
        FROM jp WHERE company_name IS NOT NULL),
m AS (SELECT p.rid, ec.time_recorded, ec.employee_count,
             row_number() OVER (PARTITION BY p.rid ORDER BY ec.time_recorded DESC,
                                ec.employee_count DESC NULLS LAST, ec.follower_count DESC NULLS LAST) AS r
      FROM p JOIN ec ON ec.company_id = p.company_id AND ec.time_recorded <= p.listed_time)
SELECT p.job_id, p.company_id, p.listed_time, m.time_recorded AS snapshot_time, m.employee_count
FROM p LEFT JOIN m ON m.rid = p.rid AND m.r = 1"""

SPECIALITY_COUNTS_DUCKDB = with_typed_duckdb(cs="company_specialities") + """
SELECT lower(trim(speciality)) AS speciality, count(DISTINCT company_id) AS companies,
       count(DISTINCT speciality) AS spellings
FROM cs WHERE speciality IS NOT NULL GROUP BY 1"""

INDUSTRY_NAME_VARIANTS_DUCKDB = with_typed_duckdb(ci="company_industries") + """
SELECT lower(trim(regexp_replace(replace(industry, '&', 'and'), '\\s+', ' ', 'g'))) AS industry,
       list_sort(list(DISTINCT industry)) AS spellings, count(DISTINCT company_id) AS companies
FROM ci WHERE industry IS NOT NULL GROUP BY 1"""

COMPANY_PROFILES_DUCKDB = with_typed_duckdb(
    c="companies", ci="company_industries", cs="company_specialities", ec="employee_counts",
    jp="job_postings") + f"""
, base AS (SELECT company_id, min(name) AS name FROM c WHERE company_id IS NOT NULL GROUP BY 1),
ind AS (SELECT company_id, list_sort(list(DISTINCT industry) FILTER (WHERE industry IS NOT NULL)) AS l
        FROM ci GROUP BY 1),
spec AS (SELECT company_id, list_sort(list(DISTINCT speciality) FILTER (WHERE speciality IS NOT NULL)) AS l
         FROM cs GROUP BY 1),
latest AS (SELECT company_id, employee_count FROM (
             SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY time_recorded DESC NULLS LAST,
                 employee_count DESC NULLS LAST, follower_count DESC NULLS LAST) AS r FROM ec) WHERE r = 1),
posts AS (SELECT {_COMPANY_ID} AS company_id, count(*) AS n FROM jp WHERE company_name IS NOT NULL GROUP BY 1)
SELECT b.company_id, b.name, coalesce(ind.l, []) AS industries, coalesce(spec.l, []) AS specialities,
       latest.employee_count, coalesce(posts.n, 0) AS nb_offres
FROM base b LEFT JOIN ind USING (company_id) LEFT JOIN spec USING (company_id)
LEFT JOIN latest USING (company_id) LEFT JOIN posts USING (company_id)"""
