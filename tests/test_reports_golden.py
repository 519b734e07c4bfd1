"""The five reports on a small case worked out by hand, plus ranking properties."""

import json

import pytest
from pyspark.sql import functions as F

from jobscope import datasets as ds
from jobscope.operators.clean import clean_csv_dataset, clean_json_dataset
from jobscope.plans import reports

# (job_id, company_name, title, med_salary, formatted_work_type); other columns are NULL.
POSTINGS = [
    ("1", "10.0", "Analyst", "100", "Full-time"),
    ("2", "10", "Analyst", None, "Full-time"),
    ("3", "20", "Analyst", "200", "Contract"),
    ("4", "20", "Baker", "50", "Full-time"),
    ("5", "30", None, "70", None),
    ("6", "99", "Clerk", "80", "Contract"),
    ("7", None, "Clerk", "90", "Internship"),
    (None, "10", "Ghost", "999", "Full-time"),
]
COMPANIES = [{"company_id": 10, "company_size": 7}, {"company_id": 20, "company_size": 1},
             {"company_id": 30, "company_size": None}]
INDUSTRIES = [(10, "Tech"), (10, "Finance"), (20, "Tech"), (20, "Tech"), (30, None)]


def raw_postings(spark, rows):
    cols = ds.JOB_POSTINGS.columns
    full = []
    for job_id, company, title, salary, work_type in rows:
        values = dict.fromkeys(cols)
        values.update(job_id=job_id, company_name=company, title=title, med_salary=salary,
                      formatted_work_type=work_type)
        full.append(tuple(values[c] for c in cols))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in cols))


def docs(spark, objects):
    return spark.createDataFrame([(json.dumps(o),) for o in objects], "raw_data string") \
        .select(F.parse_json("raw_data").alias("raw_data"))


@pytest.fixture(scope="module")
def golden(spark):
    postings = clean_csv_dataset(raw_postings(spark, POSTINGS), ds.JOB_POSTINGS)
    companies = clean_json_dataset(docs(spark, COMPANIES), ds.COMPANIES)
    industries = clean_json_dataset(
        docs(spark, [{"company_id": c, "industry": i} for c, i in INDUSTRIES]), ds.COMPANY_INDUSTRIES)
    return postings, companies, industries


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_titles(golden):
    postings, _, industries = golden
    got = set(rows(reports.top_titles_by_industry(postings, industries)))
    assert got == {("Tech", "Analyst", 4, 1), ("Tech", "Baker", 2, 2), ("Finance", "Analyst", 2, 1),
                   (None, None, 1, 1)}


def test_top_salaries_weight_repeated_links(golden):
    postings, _, industries = golden
    got = set(rows(reports.top_salaries_by_industry(postings, industries)))
    assert got == {("Tech", "Analyst", 166.67, 1), ("Tech", "Baker", 50.0, 2),
                   ("Finance", "Analyst", 100.0, 1), (None, None, 70.0, 1)}


def test_company_size_in_order_with_null_last(golden):
    postings, companies, _ = golden
    assert rows(reports.postings_by_company_size(postings, companies)) == [(1, 2), (7, 2), (None, 1)]


def test_industry_total_exceeds_postings(golden):
    postings, _, industries = golden
    assert rows(reports.postings_by_industry(postings, industries)) == [
        ("Tech", 6), ("Finance", 2), (None, 1)]


def test_work_type_counts_without_join(golden):
    postings, _, _ = golden
    assert rows(reports.postings_by_work_type(postings)) == [
        ("Full-time", 3), ("Contract", 2), ("Internship", 1)]


def test_ties_cut_by_title_at_rank_ten(spark):
    made_up = [(str(i), "10", f"Title {chr(ord('L') - i)}", None, "Full-time") for i in range(12)]
    postings = clean_csv_dataset(raw_postings(spark, made_up), ds.JOB_POSTINGS)
    industries = clean_json_dataset(docs(spark, [{"company_id": 10, "industry": "Tech"}]),
                                    ds.COMPANY_INDUSTRIES)
    got = rows(reports.top_titles_by_industry(postings, industries).orderBy("rang"))
    assert len(got) == 10
    assert [r[1] for r in got] == sorted(f"Title {chr(ord('L') - i)}" for i in range(12))[:10]
    assert [r[3] for r in got] == list(range(1, 11))


def test_close_means_rank_on_unrounded_value(spark):
    made_up = [("1", "10", "A", "10.001", None), ("2", "10", "B", "10.004", None)]
    postings = clean_csv_dataset(raw_postings(spark, made_up), ds.JOB_POSTINGS)
    industries = clean_json_dataset(docs(spark, [{"company_id": 10, "industry": "Tech"}]),
                                    ds.COMPANY_INDUSTRIES)
    got = rows(reports.top_salaries_by_industry(postings, industries).orderBy("rang"))
    assert got == [("Tech", "B", 10.0, 1), ("Tech", "A", 10.0, 2)]


def test_drill_downs(golden):
    postings, _, industries = golden
    titles = reports.top_titles_by_industry(postings, industries)
    salaries = reports.top_salaries_by_industry(postings, industries)
    assert rows(reports.titles_for_industry(titles, "Tech")) == [("Analyst", 4), ("Baker", 2)]
    assert rows(reports.salaries_for_industry(salaries, "Tech")) == [("Analyst", 166.67), ("Baker", 50.0)]
    assert rows(reports.titles_for_industry(titles, "Unknown")) == []
    assert rows(reports.titles_for_industry(titles, None)) == []
    options = rows(reports.industry_options(titles, salaries))
    assert options == [("salaries", "Finance"), ("salaries", "Tech"), ("salaries", None),
                       ("titles", "Finance"), ("titles", "Tech"), ("titles", None)]
