"""Runnable jobs: one function per job, each taking a session and the folder that
holds the input tables, and returning the job's result as a DataFrame.

Jobs that build a table write it through the table store (a new version,
swapped in only on success) and return the table as written.  Report jobs run
the same SQL that defines the published report views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope import datasets as ds
from jobscope.operators import joins
from jobscope.operators.clean import clean_dataset, clean_json_members
from jobscope.plans import (company_reports, industry_reports, market_reports, pay_reports, posting_reports,
                            predictions, quality_reports, recommendations, reports, skill_reports, table_checks)
from jobscope.sources.inputs import input_version, read_input, typed
from jobscope.plans import refresh
from jobscope.sources.readers import load_json_dataset, raw_documents, read_json_arrays
from jobscope.sources.store import TableStore

DEFAULT_INDUSTRY = "Staffing and Recruiting"


# Typed tables ---------------------------------------------------------------

def build_typed_table(spark: SparkSession, folder: str, name: str,
                      store: TableStore | None = None) -> DataFrame:
    """Clean one input table and replace its typed table with the result."""
    store = store or TableStore.for_session(spark)
    spec = ds.BY_NAME[name]
    raw = read_input(spark, folder, name)
    source = raw if spec.source == "csv" else raw_documents(raw)
    return store.replace_table("typed", name, clean_dataset(source, spec))


def clean_job_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed postings: rows with a job id, ids/counts/salaries/epochs/flags converted."""
    return build_typed_table(spark, folder, "job_postings")


def clean_benefits(spark: SparkSession, folder: str) -> DataFrame:
    """Typed benefits: rows with a job id, the id and the inferred flag typed."""
    return build_typed_table(spark, folder, "benefits")


def clean_employee_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed headcount snapshots: every snapshot with a company id, typed."""
    return build_typed_table(spark, folder, "employee_counts")


def clean_job_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Typed posting skills: rows with a job id, the code kept as written."""
    return build_typed_table(spark, folder, "job_skills")


def clean_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Typed companies from the JSON documents that carry a company_id member."""
    return build_typed_table(spark, folder, "companies")


def clean_company_industries(spark: SparkSession, folder: str) -> DataFrame:
    """Typed company industries from the JSON documents."""
    return build_typed_table(spark, folder, "company_industries")


def clean_company_specialities(spark: SparkSession, folder: str) -> DataFrame:
    """Typed company specialities from the JSON documents."""
    return build_typed_table(spark, folder, "company_specialities")


def clean_job_industries(spark: SparkSession, folder: str) -> DataFrame:
    """Typed posting industries; the industry id stays text."""
    return build_typed_table(spark, folder, "job_industries")


# Joins ----------------------------------------------------------------------

def postings_with_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Each posting paired with each industry row of its company."""
    pairs = joins.postings_with_industry(typed(spark, folder, "job_postings"),
                                         typed(spark, folder, "company_industries"))
    return pairs.select("job_id", "company_id", "title", "industry", "med_salary",
                        "formatted_work_type")


def postings_with_company(spark: SparkSession, folder: str) -> DataFrame:
    """Each posting paired with each company row of its company id."""
    pairs = joins.postings_with_company(typed(spark, folder, "job_postings"),
                                        typed(spark, folder, "companies"))
    return pairs.select("job_id", "title", "company_id", "name", "company_size", "state", "city")


# The five reports and their drill-downs -------------------------------------

def published_report(spark: SparkSession, folder: str, name: str, *datasets: str) -> DataFrame:
    """The rows of a report view over the typed tables of a folder.  Tables that were written
    from the same input files before are read as they are."""
    store = typed_store(spark, folder, *datasets)
    store.publish_view(name, reports.view_sql(name, store.namespace("typed")))
    return store.table("report", name)


def typed_store(spark: SparkSession, folder: str, *datasets: str) -> TableStore:
    """A store whose typed tables ``datasets`` hold the input tables of a folder."""
    store = TableStore.for_session(spark)
    for dataset in datasets:
        store.keep_table("typed", dataset, typed(spark, folder, dataset), input_version(spark, folder, dataset))
    return store


def dashboard_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every bar of the five dashboard charts, read from the published report views."""
    store = typed_store(spark, folder, "job_postings", "companies", "company_industries")
    refresh.publish_report_views(store)
    return reports.dashboard_bars({name: store.table("report", name) for name in reports.REPORT_VIEWS})


def top_titles_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-posted titles per company industry, ranked."""
    return published_report(spark, folder, "top_titles_by_industry", "job_postings", "company_industries")


def top_salaries_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-paid titles per company industry by exact mean stated salary, rounded
    to cents."""
    return published_report(spark, folder, "top_salaries_by_industry", "job_postings", "company_industries")


def postings_by_company_size(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per company size class, ascending by size (NULL last)."""
    return published_report(spark, folder, "postings_by_company_size", "job_postings", "companies")


def postings_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per company industry, largest first."""
    return published_report(spark, folder, "postings_by_industry", "job_postings", "company_industries")


def postings_by_work_type(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per formatted work type, largest first."""
    return published_report(spark, folder, "postings_by_work_type", "job_postings")


def industry_options(spark: SparkSession, folder: str) -> DataFrame:
    """Industries selectable in each ranking report."""
    return reports.industry_options(top_titles_by_industry(spark, folder),
                                    top_salaries_by_industry(spark, folder))


def titles_for_industry(spark: SparkSession, folder: str,
                        industry: str | None = DEFAULT_INDUSTRY) -> DataFrame:
    """One industry's top titles with their counts, for a chart."""
    return reports.titles_for_industry(top_titles_by_industry(spark, folder), industry)


def salaries_for_industry(spark: SparkSession, folder: str,
                          industry: str | None = DEFAULT_INDUSTRY) -> DataFrame:
    """One industry's best-paid titles with their rounded mean salaries, for a chart."""
    return reports.salaries_for_industry(top_salaries_by_industry(spark, folder), industry)


# Posting reports ------------------------------------------------------------

def latest_posting_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One current version per job id, written as a table keyed by job_id."""
    store = TableStore.for_session(spark)
    latest = posting_reports.latest_posting_versions(typed(spark, folder, "job_postings"))
    # Sorted by job_id within each file, so Parquet statistics let lookups skip row groups.
    return store.replace_table("typed", "latest_posting_versions", latest.sortWithinPartitions("job_id"))


def salary_by_title_period(spark: SparkSession, folder: str) -> DataFrame:
    """Pay ranges per title, pay period and currency."""
    return posting_reports.salary_by_title_period(typed(spark, folder, "job_postings"))


def postings_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per US state read from the location text."""
    return posting_reports.postings_by_state(typed(spark, folder, "job_postings"))


def daily_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Posting rows and distinct postings per listing date."""
    return posting_reports.daily_postings(typed(spark, folder, "job_postings"))


def weekly_postings_by_work_type(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per Monday-based week and work type."""
    return posting_reports.weekly_postings_by_work_type(typed(spark, folder, "job_postings"))


def views_applies_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Views, applications and apply rate per title."""
    return posting_reports.views_applies_by_title(typed(spark, folder, "job_postings"))


def title_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Titles merged by case, spacing and Unicode compatibility form."""
    return posting_reports.title_variants(typed(spark, folder, "job_postings"))


def approx_top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles holding more than one percent of all postings."""
    return posting_reports.approx_top_titles(typed(spark, folder, "job_postings"))


# Industry reports -----------------------------------------------------------

def _postings_and_industries(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return typed(spark, folder, "job_postings"), typed(spark, folder, "company_industries")


def remote_share_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Share of remote-allowed postings per company industry."""
    return industry_reports.remote_share_by_industry(*_postings_and_industries(spark, folder))


def experience_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per company industry split by experience level."""
    return industry_reports.experience_by_industry(*_postings_and_industries(spark, folder))


def postings_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Postings by industry and work type with subtotals and a total."""
    return industry_reports.postings_rollup(*_postings_and_industries(spark, folder))


def time_to_close_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hours from listing to closing per company industry."""
    return industry_reports.time_to_close_by_industry(*_postings_and_industries(spark, folder))


def keyword_postings_by_industry(spark: SparkSession, folder: str,
                                 keyword: str = "inventory") -> DataFrame:
    """Postings mentioning a keyword per company industry."""
    return industry_reports.keyword_postings_by_industry(
        *_postings_and_industries(spark, folder), keyword=keyword)


def median_salary_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median stated salary per company industry."""
    return industry_reports.median_salary_by_industry(*_postings_and_industries(spark, folder))


def approx_salary_quantiles_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Salary quartiles per company industry from quantile sketches."""
    return industry_reports.approx_salary_quantiles_by_industry(
        *_postings_and_industries(spark, folder))


def approx_distinct_companies_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct posting companies per industry."""
    return industry_reports.approx_distinct_companies_by_industry(
        *_postings_and_industries(spark, folder))


def sample_postings_by_industry(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of up to 100 postings per industry."""
    return industry_reports.sample_postings_by_industry(
        *_postings_and_industries(spark, folder), seed=seed)


def skill_demand_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most asked-for skill codes per company industry."""
    return industry_reports.skill_demand_by_industry(
        *_postings_and_industries(spark, folder), typed(spark, folder, "job_skills"))


def benefits_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """The five most offered benefits per company industry."""
    return industry_reports.benefits_by_industry(
        *_postings_and_industries(spark, folder), typed(spark, folder, "benefits"))


# Skills, benefits and posting industries ------------------------------------

def postings_per_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Known postings and raw rows per skill code."""
    return skill_reports.postings_per_skill(typed(spark, folder, "job_postings"),
                                            typed(spark, folder, "job_skills"))


def skill_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct postings per pair of skill codes asked for together."""
    return skill_reports.skill_pairs(typed(spark, folder, "job_skills"))


def skill_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Skill rules with support, confidence and lift."""
    return skill_reports.skill_association_rules(typed(spark, folder, "job_skills"))


def skill_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Skill codes grouped by frequent co-occurrence."""
    return skill_reports.skill_communities(typed(spark, folder, "job_skills"))


def benefit_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct postings, inferred postings and share per benefit type."""
    return skill_reports.benefit_prevalence(typed(spark, folder, "job_postings"),
                                            typed(spark, folder, "benefits"))


def job_industry_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per industry id of the posting itself."""
    return skill_reports.job_industry_counts(typed(spark, folder, "job_postings"),
                                             typed(spark, folder, "job_industries"))


# Company reports ------------------------------------------------------------

def top_companies_by_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty companies with the most postings."""
    return company_reports.top_companies_by_postings(typed(spark, folder, "job_postings"),
                                                     typed(spark, folder, "companies"))


def latest_company_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's latest headcount snapshot."""
    return company_reports.latest_company_headcount(typed(spark, folder, "employee_counts"))


def company_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount change between each company's first and last snapshot."""
    return company_reports.company_growth(typed(spark, folder, "employee_counts"))


def headcount_at_posting(spark: SparkSession, folder: str) -> DataFrame:
    """The posting company's headcount as recorded at or before each listing."""
    return company_reports.headcount_at_posting(typed(spark, folder, "job_postings"),
                                                typed(spark, folder, "employee_counts"))


def company_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per company, written as a table keyed by company_id."""
    profiles = company_reports.company_profiles(
        typed(spark, folder, "companies"), typed(spark, folder, "company_industries"),
        typed(spark, folder, "company_specialities"), typed(spark, folder, "employee_counts"),
        typed(spark, folder, "job_postings"))
    store = TableStore.for_session(spark)
    return store.replace_table("typed", "company_profiles", profiles.sortWithinPartitions("company_id"))


def speciality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Companies and spellings per speciality normal form."""
    return company_reports.speciality_counts(typed(spark, folder, "company_specialities"))


def industry_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Industry spellings grouped under one normal form."""
    return company_reports.industry_name_variants(typed(spark, folder, "company_industries"))


# Data quality ---------------------------------------------------------------

def orphan_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings every company report loses, with the reason."""
    return quality_reports.orphan_postings(typed(spark, folder, "job_postings"),
                                           typed(spark, folder, "companies"))


def orphan_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Benefit, skill and posting-industry rows naming unknown postings."""
    children = {name: typed(spark, folder, name)
                for name in ("benefits", "job_skills", "job_industries")}
    return quality_reports.orphan_child_rows(typed(spark, folder, "job_postings"), children)


def duplicate_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys, repeated rows and missing keys per typed table."""
    tables = {spec.name: (typed(spark, folder, spec.name), spec.key) for spec in ds.ALL}
    return quality_reports.duplicate_keys_report(tables)


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, non-nulls and distinct values per typed posting column."""
    return quality_reports.column_null_profile(typed(spark, folder, "job_postings"))


def duplicate_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptions reused verbatim by several job ids."""
    return quality_reports.duplicate_descriptions(typed(spark, folder, "job_postings"))


def near_duplicate_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of postings with nearly the same description."""
    return quality_reports.near_duplicate_postings(typed(spark, folder, "job_postings"))


def related_postings(spark: SparkSession, folder: str) -> DataFrame:
    """For every posting the five others with the most similar title and description."""
    return recommendations.related_postings(typed(spark, folder, "job_postings"))


# Loads and the report layer --------------------------------------------------

def load_json_records(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a JSON-born input's records (one per row of ``raw_data``) into its raw
    table: valid JSON becomes a variant document, the rest is set aside and counted."""
    store = TableStore.for_session(spark)
    records = read_input(spark, folder, name).select(F.col("raw_data").alias("record"))
    table, _ = load_json_dataset(store, ds.BY_NAME[name], records)
    return table


def load_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Load company JSON records into the raw companies table."""
    return load_json_records(spark, folder, "companies")


def load_company_industries(spark: SparkSession, folder: str) -> DataFrame:
    """Load company-industry JSON records into their raw table."""
    return load_json_records(spark, folder, "company_industries")


def load_company_specialities(spark: SparkSession, folder: str) -> DataFrame:
    """Load company-speciality JSON records into their raw table."""
    return load_json_records(spark, folder, "company_specialities")


def load_job_industries(spark: SparkSession, folder: str) -> DataFrame:
    """Load posting-industry JSON records into their raw table."""
    return load_json_records(spark, folder, "job_industries")


def publish_report_views(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed tables the reports read, define the five report views over
    them, and return (report, rows) as the views read now."""
    store = TableStore.for_session(spark)
    for name in ("job_postings", "companies", "company_industries"):
        build_typed_table(spark, folder, name, store)
    names = refresh.publish_report_views(store)
    rows = [(name, store.table("report", name).count()) for name in names]
    return spark.createDataFrame(rows, "report string, rows bigint")


def typed_from_json_arrays(spark: SparkSession, paths: str | list[str], name: str) -> DataFrame:
    """Typed rows of a JSON-born dataset read from files that each hold one outer
    array of documents (or a bare document, or ``[]``)."""
    spec = ds.BY_NAME[name]
    return clean_json_members(read_json_arrays(spark, paths, spec.columns), spec)


# Learned reports --------------------------------------------------------------

def salary_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted salary for postings that state none."""
    return predictions.salary_prediction(*_postings_and_industries(spark, folder))


def work_type_from_description(spark: SparkSession, folder: str) -> DataFrame:
    """Work type learned from text and filled in where missing."""
    return predictions.work_type_from_description(typed(spark, folder, "job_postings"))


def company_skill_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Companies clustered by the skill mix of their postings."""
    return predictions.company_skill_clusters(typed(spark, folder, "job_postings"),
                                              typed(spark, folder, "job_skills"))


def daily_postings_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily postings forecast per work type."""
    return predictions.daily_postings_forecast(typed(spark, folder, "job_postings"))


# Pay on a yearly footing and re-posting -----------------------------------------

def annualized_salary_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median yearly pay per company industry."""
    return pay_reports.annualized_salary_by_industry(*_postings_and_industries(spark, folder))


def repost_share_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Share of re-posted postings per company."""
    return pay_reports.repost_share_by_company(typed(spark, folder, "job_postings"))


def skill_premium_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly pay of postings with a skill against those without, per industry."""
    return pay_reports.skill_premium_by_industry(*_postings_and_industries(spark, folder),
                                                 typed(spark, folder, "job_skills"))


# The market over time and place, and rows that cannot be true -----------------------

def open_postings_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Open postings per calendar day and company industry."""
    return market_reports.open_postings_by_day(*_postings_and_industries(spark, folder))


def salary_by_state_and_title(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly pay quartiles per US state and normal title."""
    return market_reports.salary_by_state_and_title(typed(spark, folder, "job_postings"))


def employer_response_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Applications per view for each company."""
    return market_reports.employer_response_rate(typed(spark, folder, "job_postings"))


def industry_id_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names for the bare industry ids of postings."""
    return market_reports.industry_id_names(*_postings_and_industries(spark, folder), typed(spark, folder, "job_industries"))


def quarantine_implausible_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted and quarantined rows apart; the quarantined ones with their failed checks."""
    store = TableStore.for_session(spark)
    postings, counts = (table_checks.set_aside_implausible(store, name, typed(spark, folder, name))[1].select(
        F.lit(name).alias("dataset"), F.col(ds.BY_NAME[name].key).alias("id"), "failed") for name in table_checks.IMPLAUSIBLE)
    return postings.unionByName(counts)
