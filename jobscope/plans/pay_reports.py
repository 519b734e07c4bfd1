"""Pay and re-posting reports that put postings on a common footing.

Stated pay is converted to a yearly figure with fixed period factors, so hourly,
weekly and monthly postings can be compared with yearly ones.  As elsewhere,
postings are aggregated per company before the company-industry join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.operators import joins
from jobscope.operators.clean import with_typed_duckdb
from jobscope.operators.ranking import weighted_median
from jobscope.plans.skill_reports import skill_codes

# Pay periods as yearly multiples: 40-hour weeks, 52 weeks, 26 fortnights, 12 months.
YEARLY_FACTORS = {"YEARLY": 1, "MONTHLY": 12, "BIWEEKLY": 26, "WEEKLY": 52, "HOURLY": 2080}


def stated_pay(postings: DataFrame | None = None) -> Column:
    """The posting's single stated pay: ``med_salary``, else the middle of the
    ``min_salary``..``max_salary`` range when both ends are given."""
    mid = (F.col("min_salary") + F.col("max_salary")) / 2
    return F.coalesce(F.col("med_salary"), mid)


def yearly_pay() -> Column:
    """Stated pay times the pay period's yearly factor; NULL for an unknown period."""
    factor = F.lit(None).cast("double")
    for period, mult in reversed(list(YEARLY_FACTORS.items())):
        factor = F.when(F.col("pay_period") == period, F.lit(float(mult))).otherwise(factor)
    return stated_pay() * factor


def annualized_salary_by_industry(postings: DataFrame, industries: DataFrame) -> DataFrame:
    """Per industry: pairs with a yearly pay figure, their mean and exact median."""
    keyed = joins.keyed_postings(
        postings.select("company_name", yearly_pay().alias("yearly")).where(F.col("yearly").isNotNull()),
        ["yearly"])
    per_company = keyed.groupBy("company_id", "yearly").agg(F.count(F.lit(1)).alias("w"))
    links = industries.select("company_id", "industry").where(F.col("company_id").isNotNull())
    weights = per_company.join(links, "company_id").groupBy("industry", "yearly").agg(
        F.sum("w").alias("w"))
    medians = weighted_median(weights, ["industry"], "yearly", "w")
    means = weights.groupBy("industry").agg(
        (F.sum(F.col("yearly") * F.col("w")) / F.sum("w")).alias("mean_yearly_salary"))
    # NULL is an industry group of its own, so the two halves join null-safely.
    joined = medians.join(means.withColumnRenamed("industry", "_industry"),
                          F.col("industry").eqNullSafe(F.col("_industry")))
    return joined.select("industry", F.col("n").alias("postings"), "mean_yearly_salary",
                         F.col("median").alias("median_yearly_salary"))


def repost_share_by_company(postings: DataFrame) -> DataFrame:
    """Per company id: posting rows, rows listed again after an earlier original
    listing, their share, and the mean delay in days between the two listings."""
    reposted = (F.col("original_listed_time").isNotNull() & F.col("listed_time").isNotNull()
                & (F.col("original_listed_time") < F.col("listed_time")))
    delay_days = F.timestamp_diff("SECOND", F.col("original_listed_time"), F.col("listed_time")) / 86400.0
    keyed = joins.keyed_postings(postings, ["original_listed_time", "listed_time"])
    agg = keyed.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(F.when(reposted, F.lit(1))).alias("reposted"),
        F.avg(F.when(reposted, delay_days)).alias("mean_repost_days"))
    return agg.select("company_id", "postings", "reposted",
                      (F.col("reposted") / F.col("postings")).alias("repost_share"),
                      "mean_repost_days")


def skill_premium_by_industry(postings: DataFrame, industries: DataFrame,
                              skills: DataFrame) -> DataFrame:
    """Per industry and skill code: mean yearly pay of postings asking for the skill
    versus the industry's other postings with pay.  A posting's pay is the mean over
    its rows; industries come from its company."""
    paid = joins.keyed_postings(
        postings.select("job_id", "company_name", yearly_pay().alias("yearly"))
        .where(F.col("yearly").isNotNull() & F.col("job_id").isNotNull()), ["job_id", "yearly"])
    jobs_pay = paid.groupBy("job_id", "company_id").agg(F.avg("yearly").alias("pay"))
    links = industries.select("company_id", "industry").where(F.col("company_id").isNotNull()).distinct()
    hot = joins.salts_per_key(paid, "company_id")
    job_industry = joins.salted_join(jobs_pay, links, "company_id", hot=hot).groupBy("job_id", "industry").agg(
        F.avg("pay").alias("pay"))
    totals = job_industry.groupBy("industry").agg(F.count(F.lit(1)).alias("n_all"),
                                                 F.sum("pay").alias("sum_all"))
    with_skill = job_industry.join(skill_codes(skills), "job_id").groupBy("industry", "skill_abr").agg(
        F.count(F.lit(1)).alias("n_with"), F.sum("pay").alias("sum_with"))
    out = with_skill.join(totals.withColumnRenamed("industry", "_industry"),
                          F.col("industry").eqNullSafe(F.col("_industry"))).where(
        F.col("n_all") > F.col("n_with"))
    mean_with = F.col("sum_with") / F.col("n_with")
    mean_without = (F.col("sum_all") - F.col("sum_with")) / (F.col("n_all") - F.col("n_with"))
    return out.select("industry", "skill_abr", F.col("n_with").alias("postings_with"),
                      (F.col("n_all") - F.col("n_with")).alias("postings_without"),
                      mean_with.alias("mean_with"), mean_without.alias("mean_without"),
                      (mean_with - mean_without).alias("premium"))


# Reference SQL (DuckDB) over views named like the input tables ------------------

_YEARLY_DUCKDB = ("coalesce(med_salary, (min_salary + max_salary) / 2) * CASE pay_period "
                  + " ".join(f"WHEN '{p}' THEN {m}" for p, m in YEARLY_FACTORS.items()) + " END")
_PAIRS = (with_typed_duckdb(jp="job_postings", ci="company_industries", sk="job_skills")
          + ", pairs AS (SELECT jp.*, ci.industry FROM jp JOIN ci "
            "ON CAST(CAST(trim(jp.company_name) AS DECIMAL(38,0)) AS BIGINT) = ci.company_id)")

ANNUALIZED_SALARY_BY_INDUSTRY_DUCKDB = _PAIRS + f"""
SELECT industry, count(*) AS postings, avg({_YEARLY_DUCKDB}) AS mean_yearly_salary,
       median({_YEARLY_DUCKDB}) AS median_yearly_salary
FROM pairs WHERE {_YEARLY_DUCKDB} IS NOT NULL GROUP BY industry"""

REPOST_SHARE_BY_COMPANY_DUCKDB = with_typed_duckdb(jp="job_postings") + """
, k AS (SELECT CAST(CAST(trim(company_name) AS DECIMAL(38,0)) AS BIGINT) AS company_id,
               original_listed_time < listed_time AS reposted,
               date_diff('second', original_listed_time, listed_time) / 86400.0 AS days
        FROM jp WHERE company_name IS NOT NULL)
SELECT company_id, count(*) AS postings, count(*) FILTER (WHERE reposted) AS reposted,
       count(*) FILTER (WHERE reposted) / count(*) AS repost_share,
       avg(days) FILTER (WHERE reposted) AS mean_repost_days
FROM k GROUP BY company_id"""

SKILL_PREMIUM_BY_INDUSTRY_DUCKDB = with_typed_duckdb(
    jp="job_postings", ci="company_industries", sk="job_skills") + f"""
, jobs_pay AS (SELECT job_id, CAST(CAST(trim(company_name) AS DECIMAL(38,0)) AS BIGINT) AS company_id,
                      avg({_YEARLY_DUCKDB}) AS pay
               FROM jp WHERE job_id IS NOT NULL AND company_name IS NOT NULL AND {_YEARLY_DUCKDB} IS NOT NULL
               GROUP BY 1, 2),
links AS (SELECT DISTINCT company_id, industry FROM ci WHERE company_id IS NOT NULL),
ji AS (SELECT job_id, industry, avg(pay) AS pay FROM jobs_pay JOIN links USING (company_id) GROUP BY 1, 2),
codes AS (SELECT DISTINCT job_id, upper(trim(skill_abr)) AS skill_abr FROM sk
          WHERE job_id IS NOT NULL AND skill_abr IS NOT NULL),
totals AS (SELECT industry, count(*) AS n_all, sum(pay) AS sum_all FROM ji GROUP BY 1),
w AS (SELECT industry, skill_abr, count(*) AS n_with, sum(pay) AS sum_with
      FROM ji JOIN codes USING (job_id) GROUP BY 1, 2)
SELECT w.industry, skill_abr, n_with AS postings_with, n_all - n_with AS postings_without,
       sum_with / n_with AS mean_with, (sum_all - sum_with) / (n_all - n_with) AS mean_without,
       sum_with / n_with - (sum_all - sum_with) / (n_all - n_with) AS premium
FROM w JOIN totals ON w.industry IS NOT DISTINCT FROM totals.industry WHERE n_all > n_with"""
