"""Streaming jobs: arrivals in any order, stops, and batches that fail and run again."""

import pytest
from pyspark.errors import StreamingQueryException

from jobscope.sources.store import TableStore
from jobscope.streaming import postings as streams

DAY = 86_400_000
MARCH = 1_709_251_200_000  # 2024-03-01


def deliver(spark, folder, rows):
    """Let rows of (job_id, company, work type, day of March from 0, views, title) arrive as one file."""
    made = [{"job_id": job, "company_name": company, "formatted_work_type": kind, "views": views, "title": title,
             "listed_time": None if day is None else str(MARCH + day * DAY)} for job, company, kind, day, views, title in rows]
    schema = ", ".join(f"{c} string" for c in streams.POSTING_COLUMNS)
    full = [tuple(row.get(c) for c in streams.POSTING_COLUMNS) for row in made]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(folder)


FIRST = [("1", "10", "Full-time", 3, "5", "new"), ("2", "10", "Contract", None, None, "b"), (None, "10", "Contract", 1, "1", "no id")]
SECOND = [("1", "10", "Full-time", 2, "9", "old"), ("3", "20", None, 2, "1", "c"), ("4", None, "Contract", 2, "1", "d")]


class FailsOnce(TableStore):
    """A store that writes a table completely and then fails, the first time only."""

    failed = False

    def point_table(self, layer, name, path, schema_ddl=None):
        if not self.failed and self.exists(layer, name):
            self.failed = True
            raise RuntimeError("made up for this test: lost before the table was published")
        super().point_table(layer, name, path, schema_ddl)


def totals(df):
    return {r[0]: r[1] for r in df.collect()}


def test_counts_survive_a_batch_that_fails_and_runs_again(spark, tmp_path):
    store = FailsOnce(spark, str(tmp_path / "store"), "streamtest")
    source, checkpoint = str(tmp_path / "in"), str(tmp_path / "checkpoint")
    deliver(spark, source, FIRST)
    with pytest.raises(StreamingQueryException):
        streams.stream_postings_by_work_type(spark, source, checkpoint, store, "parquet")
    assert totals(streams.stream_postings_by_work_type(spark, source, checkpoint, store, "parquet")) == {"Full-time": 1, "Contract": 1}
    deliver(spark, source, SECOND)
    for _ in range(2):  # the second run finds nothing new
        found = totals(streams.stream_postings_by_work_type(spark, source, checkpoint, store, "parquet"))
        assert found == {"Full-time": 2, "Contract": 2}


def test_industries_count_every_posting_of_their_companies(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), "streamtest2")
    source, checkpoint = str(tmp_path / "in"), str(tmp_path / "checkpoint")
    industries = spark.createDataFrame([(10, "Health"), (10, None), (20, "Health"), (None, "Nobody")], "company_id bigint, industry string")
    for rows in (FIRST, SECOND):
        deliver(spark, source, rows)
        found = totals(streams.stream_postings_by_industry(spark, source, industries, checkpoint, store, "parquet"))
    assert found == {"Health": 4, None: 3}


def test_late_older_versions_never_win(spark, tmp_path):
    source, target, checkpoint = (str(tmp_path / name) for name in ("in", "latest", "checkpoint"))
    for rows in (FIRST, SECOND, FIRST):
        deliver(spark, source, rows)
        found = streams.stream_latest_postings(spark, source, target, checkpoint, "parquet")
    assert sorted((r.job_id, r.title) for r in found.collect()) == [(1, "new"), (2, "b"), (3, "c"), (4, "d")]
    again = streams.stream_latest_postings(spark, source, target, str(tmp_path / "from-the-start"), "parquet")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, found.collect()))


def test_days_close_once_the_allowance_has_passed(spark, tmp_path):
    source, checkpoint = str(tmp_path / "in"), str(tmp_path / "checkpoint")
    days = {}
    for day in (0, 1, 9, 0):  # the last file comes too late for its day
        deliver(spark, source, [(str(i), "10", "Contract", day, "1", "x") for i in range(3)])
        days = {r.listed_date.day: r.posting_rows
                for r in streams.stream_daily_postings_watermark(spark, source, checkpoint, file_format="parquet").collect()}
    assert days == {1: 3, 2: 3}
