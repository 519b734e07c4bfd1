"""The five report views and their drill-downs.

Each report is one SQL text over two placeholders (``{postings}`` and
``{industries}`` or ``{companies}``).  The same text defines the published
view (over catalog table names, so it follows every rebuild of the typed
tables) and the report function (over DataFrames passed to ``spark.sql``).

All of them aggregate postings per company before joining the company tables:
the join then sees one row per company and title instead of one per posting,
which removes the skew of large employers and keeps the shuffle small.  The
per-industry ranking uses ``row_number`` with a rank filter, which Spark plans
as a partial top-k (``WindowGroupLimit``) ahead of the shuffle.

Output columns: ``nb_offres`` is a posting count, ``salaire_moyen`` a mean
salary and ``rang`` a rank.  Duplicated postings and
links count again, and salaries are averaged without converting pay periods or
currencies: the reports describe the data as scraped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions.columns import integer_rule_sql
from jobscope.operators.clean import with_typed_duckdb

COMPANY_ID = integer_rule_sql("company_name")

TOP_TITLES_BY_INDUSTRY_SQL = f"""
WITH per_company AS (
  SELECT company_id, title, COUNT(*) AS n
  FROM (SELECT {COMPANY_ID} AS company_id, title FROM {{postings}})
  WHERE company_id IS NOT NULL
  GROUP BY company_id, title
),
per_industry AS (
  SELECT ci.industry, pc.title, SUM(pc.n) AS nb_offres
  FROM per_company pc JOIN {{industries}} ci ON pc.company_id = ci.company_id
  GROUP BY ci.industry, pc.title
),
ranked AS (
  SELECT industry, title, nb_offres,
         ROW_NUMBER() OVER (PARTITION BY industry
                            ORDER BY nb_offres DESC, title ASC NULLS LAST) AS rang
  FROM per_industry
)
SELECT industry, title, nb_offres, CAST(rang AS BIGINT) AS rang
FROM ranked WHERE rang <= {{k}}
"""

# Means are exact: each salary is taken to 6 decimals as an integer number of
# micro-units, summed, and divided only at the end; the displayed value is
# rounded half away from zero to cents with integer arithmetic.
TOP_SALARIES_BY_INDUSTRY_SQL = f"""
WITH per_company AS (
  SELECT company_id, title, SUM(micros) AS micros, COUNT(*) AS n
  FROM (SELECT {COMPANY_ID} AS company_id, title,
               CAST(CAST(med_salary AS DECIMAL(24,6)) * 1000000 AS DECIMAL(38,0)) AS micros
        FROM {{postings}} WHERE med_salary IS NOT NULL)
  WHERE company_id IS NOT NULL
  GROUP BY company_id, title
),
per_industry AS (
  SELECT ci.industry, pc.title, SUM(pc.micros) AS micros, SUM(pc.n) AS n
  FROM per_company pc JOIN {{industries}} ci ON pc.company_id = ci.company_id
  GROUP BY ci.industry, pc.title
),
ranked AS (
  SELECT industry, title, micros, n,
         ROW_NUMBER() OVER (PARTITION BY industry
                            ORDER BY micros / n DESC, title ASC NULLS LAST) AS rang
  FROM per_industry
)
SELECT industry, title,
       CAST(CASE WHEN micros < 0 THEN -1 ELSE 1 END
            * ((abs(micros) + 5000 * n) div (10000 * n)) AS DOUBLE) / 100 AS salaire_moyen,
       CAST(rang AS BIGINT) AS rang
FROM ranked WHERE rang <= {{k}}
"""

POSTINGS_BY_COMPANY_SIZE_SQL = f"""
WITH per_company AS (
  SELECT company_id, COUNT(job_id) AS n
  FROM (SELECT {COMPANY_ID} AS company_id, job_id FROM {{postings}})
  WHERE company_id IS NOT NULL
  GROUP BY company_id
)
SELECT c.company_size, SUM(pc.n) AS nb_offres
FROM per_company pc JOIN {{companies}} c ON pc.company_id = c.company_id
GROUP BY c.company_size
ORDER BY c.company_size ASC NULLS LAST
"""

POSTINGS_BY_INDUSTRY_SQL = f"""
WITH per_company AS (
  SELECT company_id, COUNT(job_id) AS n
  FROM (SELECT {COMPANY_ID} AS company_id, job_id FROM {{postings}})
  WHERE company_id IS NOT NULL
  GROUP BY company_id
)
SELECT ci.industry, SUM(pc.n) AS nb_offres
FROM per_company pc JOIN {{industries}} ci ON pc.company_id = ci.company_id
GROUP BY ci.industry
ORDER BY nb_offres DESC, ci.industry ASC NULLS LAST
"""

POSTINGS_BY_WORK_TYPE_SQL = """
SELECT formatted_work_type, COUNT(job_id) AS nb_offres
FROM {postings}
WHERE formatted_work_type IS NOT NULL
GROUP BY formatted_work_type
ORDER BY nb_offres DESC, formatted_work_type ASC
"""

# Report name -> (SQL text, typed tables it reads, keyed by placeholder).
REPORT_VIEWS = {
    "top_titles_by_industry": (TOP_TITLES_BY_INDUSTRY_SQL,
                               {"postings": "job_postings", "industries": "company_industries"}),
    "top_salaries_by_industry": (TOP_SALARIES_BY_INDUSTRY_SQL,
                                 {"postings": "job_postings", "industries": "company_industries"}),
    "postings_by_company_size": (POSTINGS_BY_COMPANY_SIZE_SQL,
                                 {"postings": "job_postings", "companies": "companies"}),
    "postings_by_industry": (POSTINGS_BY_INDUSTRY_SQL,
                             {"postings": "job_postings", "industries": "company_industries"}),
    "postings_by_work_type": (POSTINGS_BY_WORK_TYPE_SQL, {"postings": "job_postings"}),
}

TOP_K = 10


def view_sql(report: str, typed_namespace: str, k: int = TOP_K) -> str:
    """The report's SQL over the typed tables of a namespace."""
    sql, tables = REPORT_VIEWS[report]
    names = {ph: f"{typed_namespace}.{table}" for ph, table in tables.items()}
    return sql.format(k=k, **names)


def _run(spark: SparkSession, report: str, k: int = TOP_K, **frames: DataFrame) -> DataFrame:
    sql, _ = REPORT_VIEWS[report]
    return spark.sql(sql.replace("{k}", str(int(k))), **frames)


def top_titles_by_industry(postings: DataFrame, industries: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most-posted titles per company industry: (industry, title, nb_offres, rang)."""
    return _run(postings.sparkSession, "top_titles_by_industry", k,
                postings=postings, industries=industries)


def top_salaries_by_industry(postings: DataFrame, industries: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k best-paid titles per industry by exact mean ``med_salary``:
    (industry, title, salaire_moyen, rang); ranked on the unrounded mean."""
    return _run(postings.sparkSession, "top_salaries_by_industry", k,
                postings=postings, industries=industries)


def postings_by_company_size(postings: DataFrame, companies: DataFrame) -> DataFrame:
    """Postings per company size class, ascending by size, NULL size last."""
    return _run(postings.sparkSession, "postings_by_company_size",
                postings=postings, companies=companies)


def postings_by_industry(postings: DataFrame, industries: DataFrame) -> DataFrame:
    """Postings per company industry, largest first; once per industry row of the company."""
    return _run(postings.sparkSession, "postings_by_industry",
                postings=postings, industries=industries)


def postings_by_work_type(postings: DataFrame) -> DataFrame:
    """Postings per formatted work type, largest first; postings without one left out."""
    return _run(postings.sparkSession, "postings_by_work_type", postings=postings)


# Drill-downs behind the charts ---------------------------------------------

def industry_options(titles_report: DataFrame, salaries_report: DataFrame) -> DataFrame:
    """Industries selectable in each ranking report: (report, industry), NULL last."""
    titles = titles_report.select(F.lit("titles").alias("report"), "industry").distinct()
    salaries = salaries_report.select(F.lit("salaries").alias("report"), "industry").distinct()
    return titles.unionByName(salaries).orderBy(F.col("report").asc(), F.col("industry").asc_nulls_last())


def titles_for_industry(titles_report: DataFrame, industry: str | None) -> DataFrame:
    """One industry's top titles as (title, nb_offres), largest first; NULL matches nothing."""
    return (
        titles_report.where(F.col("industry") == F.lit(industry))
        .orderBy(F.col("nb_offres").desc(), F.col("rang").asc())
        .select("title", "nb_offres")
    )


def salaries_for_industry(salaries_report: DataFrame, industry: str | None) -> DataFrame:
    """One industry's best-paid titles as (title, salaire_moyen), by rounded mean then rank."""
    return (
        salaries_report.where(F.col("industry") == F.lit(industry))
        .orderBy(F.col("salaire_moyen").desc(), F.col("rang").asc())
        .select("title", "salaire_moyen")
    )


def report_series(report: DataFrame, label: str, value: str, *keys: str) -> DataFrame:
    """The (label, value) pairs behind a bar chart of a report, after any ``keys``."""
    return report.select(*keys, label, value)


#: The label, the value and the order of the bars in each chart; ``by`` makes one chart per value.
CHARTS = {
    "top_titles_by_industry": {"by": "industry", "label": "title", "value": "nb_offres", "order": "nb_offres DESC, rang"},
    "top_salaries_by_industry": {"by": "industry", "label": "title", "value": "salaire_moyen", "order": "salaire_moyen DESC, rang"},
    "postings_by_company_size": {"label": "company_size", "value": "nb_offres", "order": "company_size ASC NULLS LAST"},
    "postings_by_industry": {"label": "industry", "value": "nb_offres", "order": "nb_offres DESC, industry ASC NULLS LAST"},
    "postings_by_work_type": {"label": "formatted_work_type", "value": "nb_offres", "order": "nb_offres DESC, formatted_work_type"},
}


def dashboard_bars(views: dict[str, DataFrame]) -> DataFrame:
    """One row per bar of every chart: (chart, selection, position, label, value).

    The ranking charts have one selection per industry; rows without an industry give no bars
    there.  Positions count from 1 in the order in which a chart shows its bars."""
    def bars(chart: str, by: str | None = None, *, label: str, value: str, order: str) -> DataFrame:
        rows = views[chart].where(f"{by} IS NOT NULL") if by else views[chart]
        return report_series(rows.select(
            F.lit(chart).alias("chart"), (F.col(by) if by else F.lit(None).cast("string")).alias("selection"),
            F.expr(f"row_number() OVER (PARTITION BY {by or 1} ORDER BY {order})").cast("long").alias("position"),
            F.col(label).cast("string").alias("label"), F.col(value).cast("double").alias("value")),
            "label", "value", "chart", "selection", "position")

    return reduce(DataFrame.unionByName, [bars(chart, **parts) for chart, parts in CHARTS.items()])


# Reference SQL (DuckDB) over views named like the input tables ------------------

_COMPANY_ID_DUCKDB = "CAST(CAST(trim(jp.company_name) AS DECIMAL(38,0)) AS BIGINT)"
_PAIRS_DUCKDB = (with_typed_duckdb(jp="job_postings", ci="company_industries")
                 + f", pairs AS (SELECT jp.*, ci.company_id AS ci_company_id, ci.industry "
                   f"FROM jp JOIN ci ON {_COMPANY_ID_DUCKDB} = ci.company_id)")

POSTINGS_WITH_INDUSTRY_DUCKDB = _PAIRS_DUCKDB + """
SELECT job_id, ci_company_id AS company_id, title, industry, med_salary, formatted_work_type
FROM pairs"""

POSTINGS_WITH_COMPANY_DUCKDB = with_typed_duckdb(jp="job_postings", c="companies") + f"""
SELECT jp.job_id, jp.title, c.company_id, c.name, c.company_size, c.state, c.city
FROM jp JOIN c ON {_COMPANY_ID_DUCKDB} = c.company_id"""

TOP_TITLES_BY_INDUSTRY_DUCKDB = _PAIRS_DUCKDB + """
, ranked AS (
  SELECT industry, title, COUNT(*) AS nb_offres,
         ROW_NUMBER() OVER (PARTITION BY industry ORDER BY COUNT(*) DESC, title ASC NULLS LAST) AS rang
  FROM pairs GROUP BY industry, title)
SELECT industry, title, nb_offres, rang FROM ranked WHERE rang <= 10"""

TOP_SALARIES_BY_INDUSTRY_DUCKDB = _PAIRS_DUCKDB + """
, sums AS (
  SELECT industry, title,
         SUM(CAST(CAST(med_salary AS DECIMAL(24,6)) * 1000000 AS HUGEINT)) AS u, COUNT(*) AS n
  FROM pairs WHERE med_salary IS NOT NULL GROUP BY industry, title),
ranked AS (
  SELECT industry, title, u, n,
         ROW_NUMBER() OVER (PARTITION BY industry ORDER BY u / n DESC, title ASC NULLS LAST) AS rang
  FROM sums)
SELECT industry, title,
       CAST(sign(u) * ((abs(u) + 5000 * n) // (10000 * n)) AS DOUBLE) / 100 AS salaire_moyen, rang
FROM ranked WHERE rang <= 10"""

POSTINGS_BY_COMPANY_SIZE_DUCKDB = with_typed_duckdb(jp="job_postings", c="companies") + f"""
SELECT c.company_size, COUNT(jp.job_id) AS nb_offres
FROM jp JOIN c ON {_COMPANY_ID_DUCKDB} = c.company_id
GROUP BY c.company_size ORDER BY c.company_size ASC NULLS LAST"""

POSTINGS_BY_INDUSTRY_DUCKDB = _PAIRS_DUCKDB + """
SELECT industry, COUNT(job_id) AS nb_offres FROM pairs
GROUP BY industry ORDER BY nb_offres DESC, industry ASC NULLS LAST"""

POSTINGS_BY_WORK_TYPE_DUCKDB = with_typed_duckdb(jp="job_postings") + """
SELECT formatted_work_type, COUNT(job_id) AS nb_offres FROM jp
WHERE formatted_work_type IS NOT NULL
GROUP BY formatted_work_type ORDER BY nb_offres DESC, formatted_work_type ASC"""

INDUSTRY_OPTIONS_DUCKDB = f"""
WITH t AS ({TOP_TITLES_BY_INDUSTRY_DUCKDB}), s AS ({TOP_SALARIES_BY_INDUSTRY_DUCKDB})
SELECT DISTINCT 'titles' AS report, industry FROM t
UNION ALL SELECT DISTINCT 'salaries' AS report, industry FROM s
ORDER BY report, industry NULLS LAST"""

TITLES_FOR_INDUSTRY_DUCKDB = f"""
WITH t AS ({TOP_TITLES_BY_INDUSTRY_DUCKDB})
SELECT title, nb_offres FROM t WHERE industry = 'Staffing and Recruiting'
ORDER BY nb_offres DESC, rang"""

SALARIES_FOR_INDUSTRY_DUCKDB = f"""
WITH s AS ({TOP_SALARIES_BY_INDUSTRY_DUCKDB})
SELECT title, salaire_moyen FROM s WHERE industry = 'Staffing and Recruiting'
ORDER BY salaire_moyen DESC, rang"""


_POSITION = "ROW_NUMBER() OVER (PARTITION BY industry ORDER BY {} DESC, rang)"
DASHBOARD_DATA_DUCKDB = f"""
WITH t AS ({TOP_TITLES_BY_INDUSTRY_DUCKDB}), s AS ({TOP_SALARIES_BY_INDUSTRY_DUCKDB}),
  c AS ({POSTINGS_BY_COMPANY_SIZE_DUCKDB}), i AS ({POSTINGS_BY_INDUSTRY_DUCKDB}), w AS ({POSTINGS_BY_WORK_TYPE_DUCKDB})
SELECT 'top_titles_by_industry' AS chart, industry AS selection, {_POSITION.format('nb_offres')} AS position,
       title AS label, CAST(nb_offres AS DOUBLE) AS value FROM t WHERE industry IS NOT NULL
UNION ALL SELECT 'top_salaries_by_industry', industry, {_POSITION.format('salaire_moyen')}, title, salaire_moyen
FROM s WHERE industry IS NOT NULL
UNION ALL SELECT 'postings_by_company_size', NULL, ROW_NUMBER() OVER (ORDER BY company_size NULLS LAST),
       CAST(company_size AS VARCHAR), nb_offres FROM c
UNION ALL SELECT 'postings_by_industry', NULL, ROW_NUMBER() OVER (ORDER BY nb_offres DESC, industry NULLS LAST), industry, nb_offres FROM i
UNION ALL SELECT 'postings_by_work_type', NULL, ROW_NUMBER() OVER (ORDER BY nb_offres DESC, formatted_work_type),
       formatted_work_type, nb_offres FROM w"""
