"""Reports over the typed postings alone: versions, time series, pay and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators.clean import with_typed_duckdb
from jobscope.operators.text import title_form

def latest_posting_versions(postings: DataFrame) -> DataFrame:
    """One current version per job id: the latest listing (NULL earliest), then the
    most views (NULL lowest); with version counts and the first listing time."""
    chosen = F.max(F.struct("listed_time", "views", "title", "company_name"))
    agg = postings.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        chosen.alias("v"), F.count(F.lit(1)).alias("versions"),
        F.min("listed_time").alias("first_listed_time"))
    return agg.select("job_id", "v.listed_time", "v.views", "v.title", "v.company_name",
                      F.col("versions").cast("bigint"), "first_listed_time")


def salary_by_title_period(postings: DataFrame) -> DataFrame:
    """Pay ranges per (title, pay period, currency), without converting either."""
    stated = postings.where(F.col("min_salary").isNotNull() | F.col("med_salary").isNotNull()
                            | F.col("max_salary").isNotNull())
    return stated.groupBy("title", "pay_period", "currency").agg(
        F.count(F.lit(1)).alias("postings"),
        F.min("min_salary").alias("min_salary"),
        F.max("max_salary").alias("max_salary"),
        F.avg("med_salary").alias("mean_med_salary"),
    )


# A US state in free-text locations: "<text>, XX" or "XX, United States".
STATE_AT_END = r"(?s)^.*, ([A-Z]{2})\z"
STATE_OF_COUNTRY = r"^([A-Z]{2}), United States\z"


def state_of_location(location: str = "location") -> F.Column:
    loc = F.col(location)
    at_end = F.regexp_extract(loc, STATE_AT_END, 1)
    of_country = F.regexp_extract(loc, STATE_OF_COUNTRY, 1)
    return (F.when(of_country != "", of_country).when(at_end != "", at_end)
            .otherwise(F.lit(None).cast("string")))


def postings_by_state(postings: DataFrame) -> DataFrame:
    """Posting rows per US state read from the location, largest first."""
    return (postings.select(state_of_location().alias("state")).groupBy("state")
            .agg(F.count(F.lit(1)).alias("nb_offres"))
            .orderBy(F.col("nb_offres").desc(), F.col("state").asc_nulls_last()))


def daily_postings(postings: DataFrame) -> DataFrame:
    """Posting rows and distinct postings per listing date."""
    listed = postings.where(F.col("listed_time").isNotNull()).select(
        F.to_date("listed_time").alias("listed_date"), "job_id")
    return (listed.groupBy("listed_date")
            .agg(F.count(F.lit(1)).alias("posting_rows"), F.count_distinct("job_id").alias("postings"))
            .orderBy("listed_date"))


def weekly_postings_by_work_type(postings: DataFrame) -> DataFrame:
    """Posting rows per (week starting Monday, formatted work type)."""
    listed = postings.where(F.col("listed_time").isNotNull()).select(
        F.to_date(F.date_trunc("week", F.col("listed_time"))).alias("week_start"),
        "formatted_work_type")
    return listed.groupBy("week_start", "formatted_work_type").agg(F.count(F.lit(1)).alias("nb_offres"))


def views_applies_by_title(postings: DataFrame) -> DataFrame:
    """Postings, total views and applications per title, and the apply rate over rows
    where both are known."""
    both = F.col("views").isNotNull() & F.col("applies").isNotNull()
    agg = postings.groupBy("title").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum("views").alias("views"),
        F.sum("applies").alias("applies"),
        F.sum(F.when(both, F.col("views"))).alias("_v"),
        F.sum(F.when(both, F.col("applies"))).alias("_a"),
    )
    rate = F.when(F.col("_v") != 0, F.col("_a") / F.col("_v"))
    return agg.select("title", "postings", "views", "applies", rate.cast("double").alias("apply_rate"))


def title_variants(postings: DataFrame) -> DataFrame:
    """Titles merged by normal form (NFKC, spacing, case): raw spellings, distinct
    postings and rows.  The normal form is computed once per distinct raw title."""
    per_title = postings.where(F.col("title").isNotNull()).groupBy("title", "job_id").agg(
        F.count(F.lit(1)).alias("rows"))
    # The one-element explode keeps filters on the form above it, so the Python
    # normalisation runs once per distinct title.
    forms = per_title.select("title").distinct().select(
        "title", F.explode(F.array(title_form("title"))).alias("form"))
    merged = per_title.join(forms, "title").where(F.col("form") != "")
    return merged.groupBy("form").agg(
        F.count_distinct("title").alias("spellings"),
        F.count_distinct("job_id").alias("postings"),
        F.sum("rows").alias("posting_rows"),
    ).select(F.col("form").alias("title"), "spellings", "postings",
             F.col("posting_rows").cast("bigint"))


def approx_top_titles(postings: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Titles holding more than ``share`` of all posting rows (heavy hitters).

    Two passes, neither shuffling the titles: a frequent-items sketch with support
    ``share - slack`` lists a bounded set of candidates (at most ``1/(share-slack)``),
    then their rows are counted exactly.  The reported estimate is that exact count."""
    total = postings.count()
    if total == 0:
        return postings.sparkSession.createDataFrame([], "title string, postings_estimate double")
    titles = postings.select("title").where(F.col("title").isNotNull())
    row = titles.stat.freqItems(["title"], support=share - slack).first()
    candidates = [t for t in (row[0] if row else []) if t is not None]
    if not candidates:
        return postings.sparkSession.createDataFrame([], "title string, postings_estimate double")
    counted = titles.where(F.col("title").isin(candidates)).groupBy("title").agg(
        F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") > share * total).select(
        "title", F.col("n").cast("double").alias("postings_estimate"))


# Reference SQL (DuckDB) over views named like the input tables ------------------

_JP = with_typed_duckdb(jp="job_postings")

LATEST_POSTING_VERSIONS_DUCKDB = _JP + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY listed_time DESC NULLS LAST,
                 views DESC NULLS LAST, title DESC NULLS LAST, company_name DESC NULLS LAST) AS r,
                 count(*) OVER (PARTITION BY job_id) AS versions,
                 min(listed_time) OVER (PARTITION BY job_id) AS first_listed_time FROM jp)
SELECT job_id, listed_time, views, title, company_name, versions, first_listed_time
FROM ranked WHERE r = 1"""

SALARY_BY_TITLE_PERIOD_DUCKDB = _JP + """
SELECT title, pay_period, currency, count(*) AS postings, min(min_salary) AS min_salary,
       max(max_salary) AS max_salary, avg(med_salary) AS mean_med_salary
FROM jp WHERE min_salary IS NOT NULL OR med_salary IS NOT NULL OR max_salary IS NOT NULL
GROUP BY title, pay_period, currency"""

POSTINGS_BY_STATE_DUCKDB = _JP + """
, s AS (SELECT CASE
    WHEN regexp_matches(location, '^[A-Z]{2}, United States$') THEN substr(location, 1, 2)
    WHEN regexp_matches(location, '(?s)^.*, [A-Z]{2}$') THEN substr(location, length(location) - 1, 2)
  END AS state FROM jp)
SELECT state, count(*) AS nb_offres FROM s GROUP BY state
ORDER BY nb_offres DESC, state ASC NULLS LAST"""

DAILY_POSTINGS_DUCKDB = _JP + """
SELECT CAST(listed_time AS DATE) AS listed_date, count(*) AS posting_rows,
       count(DISTINCT job_id) AS postings
FROM jp WHERE listed_time IS NOT NULL GROUP BY 1 ORDER BY 1"""

WEEKLY_POSTINGS_BY_WORK_TYPE_DUCKDB = _JP + """
SELECT CAST(date_trunc('week', listed_time) AS DATE) AS week_start, formatted_work_type,
       count(*) AS nb_offres
FROM jp WHERE listed_time IS NOT NULL GROUP BY 1, 2"""

VIEWS_APPLIES_BY_TITLE_DUCKDB = _JP + """
SELECT title, count(*) AS postings, sum(views) AS views, sum(applies) AS applies,
       CASE WHEN sum(views) FILTER (WHERE views IS NOT NULL AND applies IS NOT NULL) <> 0
            THEN sum(applies) FILTER (WHERE views IS NOT NULL AND applies IS NOT NULL)
                 / sum(views) FILTER (WHERE views IS NOT NULL AND applies IS NOT NULL) END AS apply_rate
FROM jp GROUP BY title"""
