"""Reports per industry of the posting company.

"Industry" is always the company's industry: a posting counts once per industry
row of its company (``postings_with_industry``).  Additive measures aggregate
postings per company before the join (``industry_totals``); reports that need
individual pairs use the salted join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators import joins
from jobscope.operators.clean import with_typed_duckdb
from jobscope.operators.ranking import top_k_per_group, weighted_median
from jobscope.operators.text import contains_keyword

def _count_if(cond) -> F.Column:
    return F.when(cond, 1).otherwise(0)


def remote_share_by_industry(postings: DataFrame, industries: DataFrame) -> DataFrame:
    """Share of pairs whose posting allows remote work (false and NULL are not remote)."""
    totals = joins.industry_totals(
        postings, industries,
        {"nb_offres": F.lit(1), "remote_offres": _count_if(F.col("remote_allowed"))},
        posting_columns=("remote_allowed",))
    return totals.select(
        "industry", F.col("nb_offres").cast("bigint"), F.col("remote_offres").cast("bigint"),
        (F.col("remote_offres") / F.col("nb_offres")).cast("double").alias("remote_share"))


# Experience levels reported as columns: (column name, exact level text).
EXPERIENCE_LEVELS = (
    ("entry_level", "Entry level"),
    ("associate", "Associate"),
    ("mid_senior_level", "Mid-Senior level"),
    ("director", "Director"),
    ("executive", "Executive"),
    ("internship", "Internship"),
)


def experience_by_industry(postings: DataFrame, industries: DataFrame) -> DataFrame:
    """Pairs per industry split by experience level, one column per level plus the rest."""
    level = F.col("formatted_experience_level")
    known = [text for _, text in EXPERIENCE_LEVELS]
    measures = {name: _count_if(level == text) for name, text in EXPERIENCE_LEVELS}
    measures["other_level"] = _count_if(level.isNull() | ~level.isin(*known))
    measures["nb_offres"] = F.lit(1)
    totals = joins.industry_totals(postings, industries, measures,
                                   posting_columns=("formatted_experience_level",))
    return totals.select("industry", *[F.col(c).cast("bigint") for c in measures])


def postings_rollup(postings: DataFrame, industries: DataFrame) -> DataFrame:
    """Pairs by (industry, work type) with industry subtotals and a grand total.

    ``level`` is ``detail``, ``industry`` or ``total``, so a subtotal is never
    confused with a NULL group."""
    totals = joins.industry_totals(postings, industries, {"n": F.lit(1)},
                                   keys=("formatted_work_type",))
    rolled = totals.rollup("industry", "formatted_work_type").agg(
        F.sum("n").cast("bigint").alias("nb_offres"), F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "industry")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "industry", "formatted_work_type", "nb_offres")


def time_to_close_by_industry(postings: DataFrame, industries: DataFrame) -> DataFrame:
    """Pairs, closed pairs and mean hours from listing to closing, per industry.

    Durations are summed exactly in milliseconds; negative durations are kept."""
    closed = F.col("listed_time").isNotNull() & F.col("closed_time").isNotNull()
    millis = F.timestamp_diff("MILLISECOND", F.col("listed_time"), F.col("closed_time"))
    totals = joins.industry_totals(
        postings, industries,
        {"nb_offres": F.lit(1), "closed_offres": _count_if(closed),
         "closed_millis": F.when(closed, millis).otherwise(F.lit(0).cast("bigint"))},
        posting_columns=("listed_time", "closed_time"))
    mean_hours = F.when(F.col("closed_offres") > 0,
                        F.col("closed_millis") / F.col("closed_offres") / F.lit(3_600_000.0))
    return totals.select("industry", F.col("nb_offres").cast("bigint"),
                         F.col("closed_offres").cast("bigint"),
                         mean_hours.cast("double").alias("mean_hours_to_close"))


def keyword_postings_by_industry(postings: DataFrame, industries: DataFrame,
                                 keyword: str = "inventory") -> DataFrame:
    """Pairs whose posting title or description mentions ``keyword`` (any case), per
    industry with at least one such pair."""
    match = contains_keyword("title", keyword) | contains_keyword("description", keyword)
    totals = joins.industry_totals(
        postings, industries, {"matches": _count_if(match), "nb_offres": F.lit(1)},
        posting_columns=("title", "description"))
    return totals.where(F.col("matches") > 0).select(
        "industry", F.col("matches").cast("bigint"), F.col("nb_offres").cast("bigint"))


def _salary_counts(postings: DataFrame, industries: DataFrame) -> DataFrame:
    """(industry, med_salary, weight): stated salaries per industry with repeat counts."""
    keyed = joins.keyed_postings(postings.where(F.col("med_salary").isNotNull()), ["med_salary"])
    per_company = keyed.groupBy("company_id", "med_salary").agg(F.count(F.lit(1)).alias("w"))
    links = industries.select("company_id", "industry").where(F.col("company_id").isNotNull())
    return (per_company.join(links, "company_id")
            .groupBy("industry", "med_salary").agg(F.sum("w").alias("w")))


def median_salary_by_industry(postings: DataFrame, industries: DataFrame) -> DataFrame:
    """Exact median of stated single salaries over pairs, per industry."""
    med = weighted_median(_salary_counts(postings, industries), ["industry"], "med_salary", "w")
    return med.select("industry", "n", F.col("median").alias("median_salary"))


def approx_salary_quantiles_by_industry(postings: DataFrame, industries: DataFrame,
                                        accuracy: int = 10_000) -> DataFrame:
    """Quartiles of stated single salaries over pairs, per industry, from mergeable
    quantile sketches (rank error at most 1/``accuracy`` of the group size)."""
    pairs = joins.postings_with_industry(postings.where(F.col("med_salary").isNotNull()),
                                         industries, columns=("med_salary",))
    q = F.percentile_approx("med_salary", [0.25, 0.5, 0.75], accuracy)
    agg = pairs.groupBy("industry").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("industry", F.col("n").cast("bigint"),
                      F.col("q")[0].cast("double").alias("p25"),
                      F.col("q")[1].cast("double").alias("p50"),
                      F.col("q")[2].cast("double").alias("p75"))


def approx_distinct_companies_by_industry(postings: DataFrame, industries: DataFrame,
                                          rsd: float = 0.01) -> DataFrame:
    """Estimated distinct posting companies per industry (HyperLogLog++, relative
    standard deviation ``rsd``) and the exact number of pairs."""
    keyed = joins.keyed_postings(postings, [])
    per_company = keyed.groupBy("company_id").agg(F.count(F.lit(1)).alias("n"))
    links = industries.select("company_id", "industry").where(F.col("company_id").isNotNull())
    joined = per_company.join(links, "company_id")
    return joined.groupBy("industry").agg(
        F.approx_count_distinct("company_id", rsd).cast("double").alias("companies_estimate"),
        F.sum("n").cast("bigint").alias("nb_offres"))


def sample_postings_by_industry(postings: DataFrame, industries: DataFrame, seed: int = 42,
                                per_industry: int = 100) -> DataFrame:
    """A uniform random sample without replacement of up to ``per_industry`` pairs per
    industry: every pair gets a pseudo-random key and the smallest keys win (a partial
    top-k per task, so large industries stay cheap).

    The key depends on the seed, the pair and the number of its copy only, so the sample
    does not change with file splits or cores."""
    pairs = joins.postings_with_industry(postings, industries).select("industry", "job_id", "title")
    counted = pairs.groupBy("industry", "job_id", "title").agg(F.count("*").alias("_copies"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ("industry", "job_id", "title")]
    keyed = copies.withColumn("_key", F.sha2(F.concat_ws("\1", F.lit(str(seed)), *parts, F.col("_copy")), 256))
    top = top_k_per_group(keyed, ["industry"], [F.col("_key")], per_industry, rank_name="_r")
    return top.select("industry", "job_id", "title")


def skill_demand_by_industry(postings: DataFrame, industries: DataFrame, skills: DataFrame,
                             k: int = 10) -> DataFrame:
    """The k skill codes asked for by the most distinct postings in each industry."""
    from jobscope.plans.skill_reports import skill_codes

    return _distinct_postings_by_industry(postings, industries, skill_codes(skills), "skill_abr", k)


def benefits_by_industry(postings: DataFrame, industries: DataFrame, benefits: DataFrame,
                         k: int = 5) -> DataFrame:
    """The k benefit types offered by the most distinct postings in each industry."""
    offered = benefits.select("job_id", "type").where(
        F.col("job_id").isNotNull() & F.col("type").isNotNull()).distinct()
    return _distinct_postings_by_industry(postings, industries, offered, "type", k)


def _distinct_postings_by_industry(postings: DataFrame, industries: DataFrame,
                                   attributes: DataFrame, item: str, k: int) -> DataFrame:
    """Rank ``item`` values per industry by distinct job ids having both.

    ``attributes`` holds distinct (job_id, item) rows.  Distinct (job_id, industry)
    pairs are joined to them on job_id; every resulting triple is then distinct, so
    a plain count gives distinct postings."""
    keyed = joins.keyed_postings(postings, ["job_id"])
    links = industries.select("company_id", "industry").where(
        F.col("company_id").isNotNull()).distinct()
    hot = joins.salts_per_key(keyed, "company_id")
    job_industries = joins.salted_join(keyed.distinct(), links, "company_id", hot=hot).select(
        "job_id", "industry").distinct()
    counts = job_industries.join(attributes, "job_id").groupBy("industry", item).agg(
        F.count(F.lit(1)).alias("postings"))
    ranked = top_k_per_group(counts, ["industry"],
                             [F.col("postings").desc(), F.col(item).asc_nulls_last()], k)
    return ranked.select("industry", item, F.col("postings").cast("bigint"), "rang")


# Reference SQL (DuckDB) over views named like the input tables ------------------

def _pairs_duckdb(**extra: str) -> str:
    """WITH clause of typed tables plus ``pairs``: postings joined to company industries."""
    return (with_typed_duckdb(jp="job_postings", ci="company_industries", **extra)
            + ", pairs AS (SELECT jp.*, ci.company_id AS ci_company_id, ci.industry FROM jp JOIN ci "
              "ON CAST(CAST(trim(jp.company_name) AS DECIMAL(38,0)) AS BIGINT) = ci.company_id)")


_PAIRS = _pairs_duckdb()

REMOTE_SHARE_BY_INDUSTRY_DUCKDB = _PAIRS + """
SELECT industry, count(*) AS nb_offres, count(*) FILTER (WHERE remote_allowed) AS remote_offres,
       count(*) FILTER (WHERE remote_allowed) / count(*) AS remote_share
FROM pairs GROUP BY industry"""

EXPERIENCE_BY_INDUSTRY_DUCKDB = _PAIRS + """
SELECT industry,
  count(*) FILTER (WHERE formatted_experience_level = 'Entry level') AS entry_level,
  count(*) FILTER (WHERE formatted_experience_level = 'Associate') AS associate,
  count(*) FILTER (WHERE formatted_experience_level = 'Mid-Senior level') AS mid_senior_level,
  count(*) FILTER (WHERE formatted_experience_level = 'Director') AS director,
  count(*) FILTER (WHERE formatted_experience_level = 'Executive') AS executive,
  count(*) FILTER (WHERE formatted_experience_level = 'Internship') AS internship,
  count(*) FILTER (WHERE formatted_experience_level IS NULL OR formatted_experience_level NOT IN
    ('Entry level', 'Associate', 'Mid-Senior level', 'Director', 'Executive', 'Internship')) AS other_level,
  count(*) AS nb_offres
FROM pairs GROUP BY industry"""

POSTINGS_ROLLUP_DUCKDB = _PAIRS + """
SELECT 'detail' AS level, industry, formatted_work_type, count(*) AS nb_offres
FROM pairs GROUP BY industry, formatted_work_type
UNION ALL SELECT 'industry', industry, NULL, count(*) FROM pairs GROUP BY industry
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM pairs"""

TIME_TO_CLOSE_BY_INDUSTRY_DUCKDB = _PAIRS + """
SELECT industry, count(*) AS nb_offres,
  count(*) FILTER (WHERE listed_time IS NOT NULL AND closed_time IS NOT NULL) AS closed_offres,
  avg(epoch_ms(closed_time) - epoch_ms(listed_time)) / 3600000.0 AS mean_hours_to_close
FROM pairs GROUP BY industry"""

KEYWORD_POSTINGS_BY_INDUSTRY_DUCKDB = _PAIRS + """
SELECT industry,
  count(*) FILTER (WHERE coalesce(contains(lower(title), 'inventory'), false)
                      OR coalesce(contains(lower(description), 'inventory'), false)) AS matches,
  count(*) AS nb_offres
FROM pairs GROUP BY industry HAVING matches > 0"""

MEDIAN_SALARY_BY_INDUSTRY_DUCKDB = _PAIRS + """
SELECT industry, count(*) AS n, median(med_salary) AS median_salary
FROM pairs WHERE med_salary IS NOT NULL GROUP BY industry"""

SKILL_DEMAND_BY_INDUSTRY_DUCKDB = _pairs_duckdb(sk="job_skills") + """
, codes AS (SELECT DISTINCT job_id, upper(trim(skill_abr)) AS skill_abr FROM sk
            WHERE job_id IS NOT NULL AND skill_abr IS NOT NULL),
jobind AS (SELECT DISTINCT job_id, industry FROM pairs),
counts AS (SELECT industry, skill_abr, count(DISTINCT jobind.job_id) AS postings
           FROM jobind JOIN codes USING (job_id) GROUP BY industry, skill_abr),
ranked AS (SELECT *, row_number() OVER (PARTITION BY industry ORDER BY postings DESC,
                                        skill_abr ASC) AS rang FROM counts)
SELECT industry, skill_abr, postings, rang FROM ranked WHERE rang <= 10"""

BENEFITS_BY_INDUSTRY_DUCKDB = _pairs_duckdb(b="benefits") + """
, offered AS (SELECT DISTINCT job_id, type FROM b WHERE job_id IS NOT NULL AND type IS NOT NULL),
jobind AS (SELECT DISTINCT job_id, industry FROM pairs),
counts AS (SELECT industry, type, count(DISTINCT jobind.job_id) AS postings
           FROM jobind JOIN offered USING (job_id) GROUP BY industry, type),
ranked AS (SELECT *, row_number() OVER (PARTITION BY industry ORDER BY postings DESC,
                                        type ASC) AS rang FROM counts)
SELECT industry, type, postings, rang FROM ranked WHERE rang <= 5"""
