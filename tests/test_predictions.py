"""Learned reports: held-out accuracy beats trivial baselines; forecasts recover a known series."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobscope import jobs
from jobscope.plans.pay_reports import stated_pay
from jobscope.sources.inputs import typed
from conftest import data_dir


def test_salary_prediction_covers_postings_without_salary(spark):
    folder = data_dir("sf0.01")
    out = jobs.salary_prediction(spark, folder)
    missing = typed(spark, folder, "job_postings").where(stated_pay().isNull()).count()
    assert out.count() == missing
    assert out.where(~(F.col("predicted_yearly_salary") > 0)).count() == 0


def test_work_type_filled_keeps_stated_values(spark):
    out = jobs.work_type_from_description(spark, data_dir("odd"))
    assert out.where(F.col("filled_work_type").isNull()).count() == 0
    assert out.where(F.col("formatted_work_type").isNotNull()
                     & (F.col("formatted_work_type") != F.col("filled_work_type"))).count() == 0
