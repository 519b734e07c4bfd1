"""Reports on the market over time and place: open vacancies, pay by state, response, industry names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.operators import joins
from jobscope.operators.clean import with_typed_duckdb
from jobscope.operators.text import industry_form, title_form
from jobscope.plans.pay_reports import yearly_pay
from jobscope.plans.posting_reports import state_of_location


def open_postings_by_day(postings: DataFrame, industries: DataFrame) -> DataFrame:
    """How many postings are open on each day, per company industry: (day, industry, open_postings).

    A posting opens on its earliest listing date and is open through its latest closing date,
    else its latest expiry, else for good.  Days run from the first to the last listing date.
    Postings with the same companies and dates are counted before they meet the industries;
    an opening adds to its day, an end takes from the day after, and running sums give the stock."""
    spans = postings.groupBy("job_id").agg(
        F.to_date(F.min("listed_time")).alias("opens"), F.to_date(F.coalesce(F.max("closed_time"), F.max("expiry"))).alias("closes"),
        F.sort_array(F.collect_set(joins.company_id_of_posting())).alias("companies"))
    alike = spans.groupBy("companies", "opens", "closes").agg(F.count("*").alias("n"))
    links = industries.select("company_id", "industry").where("company_id IS NOT NULL").distinct()
    held = alike.withColumn("company_id", F.explode("companies")).join(links, "company_id").select(
        "companies", "opens", "closes", "n", "industry").distinct()
    first, last = postings.agg(F.to_date(F.min("listed_time")), F.to_date(F.max("listed_time"))).first()
    calendar = held.select("industry").distinct().select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"), "industry", F.lit(0).alias("change"))
    changes = F.array(F.struct(F.col("opens").alias("day"), F.col("n").alias("change")),
                      F.struct(F.date_add("closes", 1).alias("day"), (-F.col("n")).alias("change")))
    events = held.where("opens IS NOT NULL AND (closes IS NULL OR closes >= opens)").select(F.explode(changes).alias("e"), "industry")
    daily = calendar.unionByName(events.select("e.day", "industry", "e.change")).where(F.col("day") <= F.lit(last)).groupBy(
        "day", "industry").agg(F.sum("change").alias("change"))
    so_far = F.sum("change").over(Window.partitionBy("industry").orderBy("day"))
    return daily.select("day", "industry", so_far.cast("long").alias("open_postings"))


def salary_by_state_and_title(postings: DataFrame) -> DataFrame:
    """Exact yearly pay quartiles per US state, title in its normal form, and currency.

    Quartiles lie between neighbours in proportion; equal pays are held once per group."""
    paid = postings.select(state_of_location().alias("state"), "title", "currency", yearly_pay().alias("pay")).where(
        "pay IS NOT NULL AND title IS NOT NULL").groupBy("state", "title", "currency", "pay").agg(F.count("*").alias("n"))
    forms = paid.select("title").distinct().select("title", F.explode(F.array(title_form("title"))).alias("form"))
    found = paid.join(forms, "title").where("form != ''").groupBy("state", F.col("form").alias("title"), "currency").agg(
        F.sum("n").alias("n"), F.percentile("pay", [0.25, 0.5, 0.75], F.col("n")).alias("p"))
    return found.select("state", "title", "currency", "n", *[F.col("p")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))])


def employer_response_rate(postings: DataFrame) -> DataFrame:
    """Applications per view for each company, every posting weighing the same, highest first.

    Views and applications are running totals, so the largest of a posting's rows count."""
    known = postings.where("views IS NOT NULL AND applies IS NOT NULL")
    latest = joins.keyed_postings(known, ["job_id", "views", "applies"]).groupBy("company_id", "job_id").agg(
        F.max("views").alias("views"), F.max("applies").alias("applies")).where("views > 0")
    return latest.groupBy("company_id").agg(
        F.count("*").alias("postings"), F.sum("views").alias("views"), F.sum("applies").alias("applies"),
        F.avg(F.col("applies") / F.col("views")).alias("response_rate")).orderBy(F.desc("response_rate"), "company_id")


def industry_id_names(postings: DataFrame, industries: DataFrame, job_industries: DataFrame) -> DataFrame:
    """For each bare industry id the company industry whose postings overlap most with the id's.

    Overlap is the share of postings with both among those with either; only postings that have
    an id and a named industry count, once each."""
    ids = job_industries.select("job_id", "industry_id").where("industry_id IS NOT NULL")
    named = joins.postings_with_industry(postings, industries, ("job_id",)).where("industry IS NOT NULL").select(
        "job_id", industry_form("industry").alias("industry")).distinct()
    both = ids.distinct().join(named, "job_id")
    with_id = both.groupBy("industry_id").agg(F.count_distinct("job_id").alias("postings"))
    with_name = both.groupBy("industry").agg(F.count_distinct("job_id").alias("named"))
    pairs = both.groupBy("industry_id", "industry").agg(F.count("*").alias("together")).join(with_id, "industry_id").join(with_name, "industry")
    overlap = F.col("together") / (F.col("postings") + F.col("named") - F.col("together"))
    best = pairs.withColumn("overlap", overlap).withColumn("place", F.row_number().over(
        Window.partitionBy("industry_id").orderBy(F.desc("overlap"), "industry"))).where("place = 1")
    none = F.lit(0).cast("long")
    return ids.select("industry_id").distinct().join(best, "industry_id", "left").select(
        "industry_id", "industry", F.coalesce("postings", none).alias("postings"), F.coalesce("together", none).alias("together"), "overlap")


# Reference SQL (DuckDB) over views named like the input tables ------------------

_JP_CI = with_typed_duckdb(jp="job_postings", ci="company_industries")
_COMPANY = "CAST(CAST(trim(jp.company_name) AS DECIMAL(38,0)) AS BIGINT)"

OPEN_POSTINGS_BY_DAY_DUCKDB = _JP_CI + f"""
, own AS (SELECT DISTINCT job_id, industry FROM jp JOIN ci ON {_COMPANY} = ci.company_id),
span AS (SELECT job_id, CAST(min(listed_time) AS DATE) AS opens, CAST(coalesce(max(closed_time), max(expiry)) AS DATE) AS closes
         FROM jp GROUP BY job_id),
days AS (SELECT CAST(unnest(generate_series(CAST(min(listed_time) AS DATE), CAST(max(listed_time) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM jp)
SELECT day, industry, count(*) FILTER (WHERE opens <= day AND (closes IS NULL OR day <= closes)) AS open_postings
FROM own JOIN span USING (job_id) CROSS JOIN days GROUP BY day, industry"""

EMPLOYER_RESPONSE_RATE_DUCKDB = with_typed_duckdb(jp="job_postings") + f"""
, p AS (SELECT {_COMPANY} AS company_id, max(views) AS views, max(applies) AS applies FROM jp
        WHERE company_name IS NOT NULL AND views IS NOT NULL AND applies IS NOT NULL GROUP BY 1, job_id)
SELECT company_id, count(*) AS postings, sum(views) AS views, sum(applies) AS applies, avg(applies / views) AS response_rate
FROM p WHERE views > 0 GROUP BY company_id ORDER BY response_rate DESC, company_id"""

INDUSTRY_ID_NAMES_DUCKDB = with_typed_duckdb(jp="job_postings", ci="company_industries", ji="job_industries") + f"""
, names AS (SELECT DISTINCT job_id, lower(trim(regexp_replace(replace(industry, '&', 'and'), '\\s+', ' ', 'g'))) AS industry
            FROM jp JOIN ci ON {_COMPANY} = ci.company_id WHERE industry IS NOT NULL),
b AS (SELECT DISTINCT job_id, industry_id, industry FROM ji JOIN names USING (job_id) WHERE industry_id IS NOT NULL),
n AS (SELECT industry_id, b.industry, count(*) AS together, any_value(i.n) AS postings, any_value(m.n) AS named FROM b
      JOIN (SELECT industry_id, count(DISTINCT job_id) AS n FROM b GROUP BY 1) i USING (industry_id)
      JOIN (SELECT industry, count(DISTINCT job_id) AS n FROM b GROUP BY 1) m ON m.industry = b.industry GROUP BY ALL),
best AS (SELECT *, together / (postings + named - together) AS overlap FROM n
         QUALIFY row_number() OVER (PARTITION BY industry_id ORDER BY together / (postings + named - together) DESC, industry) = 1)
SELECT industry_id, industry, coalesce(postings, 0) AS postings, coalesce(together, 0) AS together, overlap
FROM (SELECT DISTINCT industry_id FROM ji WHERE industry_id IS NOT NULL) LEFT JOIN best USING (industry_id)"""
