"""Table store and refresh: replace only on success, views follow rebuilds, reruns do not double."""

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from jobscope.functions.columns import to_integer
from jobscope import jobs
from jobscope.plans import refresh, reports
from jobscope.sources.store import TableStore


def new_store(spark, prefix):
    return TableStore(spark, tempfile.mkdtemp(prefix="jobscope-store-"), prefix=prefix)


def test_failed_rebuild_keeps_previous_table(spark):
    store = new_store(spark, "store_keep")
    store.replace_table("typed", "t", spark.createDataFrame([("1",), ("2",)], "v string")
                        .select(to_integer("v").alias("v")))
    bad = spark.createDataFrame([("3",), ("oops",)], "v string").select(to_integer("v").alias("v"))
    with pytest.raises(PySparkException):
        store.replace_table("typed", "t", bad)
    assert sorted(r[0] for r in store.table("typed", "t").collect()) == [1, 2]


def test_rebuild_may_change_columns(spark):
    store = new_store(spark, "store_columns")
    store.replace_table("typed", "t", spark.createDataFrame([(1, 2)], "a int, b int"))
    store.replace_table("typed", "t", spark.createDataFrame([(3, "x")], "a int, c string"))
    assert [r.asDict() for r in store.table("typed", "t").collect()] == [{"a": 3, "c": "x"}]


def test_view_follows_rebuilt_table(spark):
    store = new_store(spark, "store_view")
    store.replace_table("typed", "t", spark.range(3))
    store.publish_view("n", f"SELECT count(*) AS n FROM {store.qualified('typed', 't')}")
    assert store.table("report", "n").first()[0] == 3
    store.replace_table("typed", "t", spark.range(7))
    assert store.table("report", "n").first()[0] == 7


POSTING_HEADER = ",".join(f'"{c}"' for c in (
    "job_id", "company_name", "title", "description", "max_salary", "med_salary", "min_salary",
    "pay_period", "formatted_work_type", "location", "applies", "original_listed_time",
    "remote_allowed", "views", "job_posting_url", "application_url", "application_type", "expiry",
    "closed_time", "formatted_experience_level", "skills_desc", "listed_time", "posting_domain",
    "sponsored", "work_type", "currency", "compensation_type"))


def posting_line(job_id, company, title, salary, work_type):
    values = [job_id, company, title, "", "", salary, "", "YEARLY", work_type, "Town, CA", "", "",
              "1.0", "3", "", "", "", "", "", "Associate", "", "1711000000000.0", "", "0.0", "",
              "USD", ""]
    return ",".join(f'"{v}"' for v in values)


def write_files(base):
    """Made-up raw files for every dataset, in the default folder layout."""
    def put(name, text):
        os.makedirs(os.path.join(base, name), exist_ok=True)
        with open(os.path.join(base, name, "part.txt" if "{" in text else "part.csv"), "w") as f:
            f.write(text)
    put("job_postings", "\n".join([POSTING_HEADER, posting_line("1", "10", "Analyst", "100", "Full-time"),
                                   posting_line("2", "20", "Baker", "", "Contract"), '"bad","row"']) + "\n")
    put("benefits", '"job_id","inferred","type"\n"1","1","Dental"\n"2","","Vision"\n')
    put("employee_counts", '"company_id","employee_count","follower_count","time_recorded"\n'
                           '"10","5","7","1700000000000"\n')
    put("job_skills", '"job_id","skill_abr"\n"1","ENGR"\n"2","ARTS"\n')
    put("companies", '{"company_id": 10, "name": "A", "company_size": 3}\n'
                     '{"company_id": 20, "name": "B"}\n{"company_id": 30, "na\n')
    put("company_industries", '{"company_id": 10, "industry": "Tech"}\n{"company_id": 20, "industry": null}\n')
    put("company_specialities", '{"company_id": 10, "speciality": "data"}\n')
    put("job_industries", '{"job_id": 1, "industry_id": 4}\n')


def test_refresh_twice_gives_one_run(spark):
    base = tempfile.mkdtemp(prefix="jobscope-raw-")
    write_files(base)
    store = new_store(spark, "refresh_test")
    sources = refresh.sources_under(base)
    first = sorted(tuple(r) for r in refresh.refresh_all(spark, sources, store).collect())
    counts_first = sorted(tuple(r) for r in refresh.catalog_counts(store).collect())
    second = sorted(tuple(r) for r in refresh.refresh_all(spark, sources, store).collect())
    counts_second = sorted(tuple(r) for r in refresh.catalog_counts(store).collect())
    assert first == second and counts_first == counts_second
    assert ("job_postings", 2, 1) in first and ("companies", 2, 1) in first
    assert ("report", "postings_by_work_type", 2) in counts_first
    assert store.table("report", "postings_by_industry").where(F.col("industry") == "Tech").first()[1] == 1


def test_reports_on_the_same_input_write_nothing(spark, sf0001):
    jobs.postings_by_industry(spark, sf0001)
    store = TableStore.for_session(spark)
    before = {name: store.location("typed", name) for name in ("job_postings", "company_industries")}
    jobs.top_titles_by_industry(spark, sf0001)
    assert before == {name: store.location("typed", name) for name in before}
    store.replace_table("typed", "job_postings", store.table("typed", "job_postings").limit(0))
    assert jobs.postings_by_industry(spark, sf0001).count() > 0  # a table replaced by others is written again


def test_dashboard_follows_rebuilt_tables(spark, sf0001):
    bars = jobs.dashboard_data(spark, sf0001)
    assert bars.count() > 0
    store = TableStore.for_session(spark)
    store.replace_table("typed", "job_postings", store.table("typed", "job_postings").limit(0))
    views = {name: store.table("report", name) for name in reports.REPORT_VIEWS}
    assert reports.dashboard_bars(views).count() == 0
