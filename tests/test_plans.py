"""Physical plans: partial top-k ranking, pruned scans, no Python in the reports."""

import pytest

from jobscope import jobs
from conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["top_titles_by_industry", "top_salaries_by_industry"])
def test_ranking_reports_use_partial_top_k(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("name", ["top_titles_by_industry", "top_salaries_by_industry",
                                  "postings_by_company_size", "postings_by_industry",
                                  "postings_by_work_type", "remote_share_by_industry",
                                  "skill_pairs", "headcount_at_posting", "postings_with_industry"])
def test_no_python_and_no_cartesian_product(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_report_scans_read_only_needed_columns(spark):
    df = jobs.postings_by_work_type(spark, data_dir("sf0.001"))
    physical = plan(df)
    scan = [line for line in physical.splitlines() if "FileScan parquet" in line]
    assert len(scan) == 1, physical
    assert "ReadSchema: struct<job_id:bigint,formatted_work_type:string>" in scan[0]
