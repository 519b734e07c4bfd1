"""Checks around a refresh: what it changed, and rows that cannot be true."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope import datasets as ds
from jobscope.operators.clean import with_typed_duckdb
from jobscope.sources.store import TableStore, empty_folder_like, materialize, path_exists

OLD, NEW, BOTH = 1, 2, 3


def table_changes(old: DataFrame, new: DataFrame, key: str = "job_id") -> DataFrame:
    """(key, change, changed_columns) for every key of two versions of a table.

    ``change`` is added, removed, changed or unchanged; the order and number of equal rows do
    not matter.  Values are compared by 64-bit digests, so long texts are read but not shuffled.
    Only the rows of changed keys are taken apart to find the columns whose sets of values differ."""
    columns = [c for c in old.columns if c != key]

    def digests(table: DataFrame, side: int) -> DataFrame:
        values = [F.xxhash64(F.col(c), F.col(c).isNull()).alias(c) for c in columns]
        return table.where(F.col(key).isNotNull()).select(key, F.lit(side).alias("sides"), *values)

    rows = materialize(digests(old, OLD).unionByName(digests(new, NEW)).groupBy(key, *columns).agg(
        F.bit_or("sides").alias("sides")), "row-digests")
    keys = rows.groupBy(key).agg(F.bit_or("sides").alias("held"), F.bool_and(F.col("sides") == BOTH).alias("same"))
    keys = keys.select(key, F.when(F.col("held") == OLD, "removed").when(F.col("held") == NEW, "added").when(
        F.col("same"), "unchanged").otherwise("changed").alias("change"))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    values = rows.join(keys.where("change = 'changed'"), key, "left_semi").select(key, "sides", pairs.alias("v"))
    differing = values.groupBy(key, "v.column", "v.value").agg(F.bit_or("sides").alias("sides")).where(F.col("sides") != BOTH)
    named = differing.groupBy(key).agg(F.sort_array(F.collect_set("column")).alias("changed_columns"))
    return keys.join(named, key, "left").select(
        key, "change", F.coalesce("changed_columns", F.array().cast("array<string>")).alias("changed_columns"))


def _any(columns: list[str], test) -> Column:
    return F.greatest(F.lit(False), *[F.coalesce(test(F.col(c)), F.lit(False)) for c in columns])


def _times(spec: ds.Dataset) -> list[str]:
    return [name for name, kind in spec.fields if kind == ds.EPOCH_MS]


#: Per dataset, what makes a row implausible.  A comparison with a missing value is no fault.
IMPLAUSIBLE = {
    "job_postings": {
        "applies_over_views": lambda: F.col("applies") > F.col("views"),
        "negative_value": lambda: _any(["max_salary", "med_salary", "min_salary", "views", "applies"], lambda c: c < 0),
        "original_after_listed": lambda: F.col("original_listed_time") > F.col("listed_time"),
        "pay_range": lambda: F.col("min_salary") > F.col("max_salary"),
        "time_in_seconds": lambda: _any(_times(ds.JOB_POSTINGS), lambda c: c < F.lit("1971-01-01").cast("timestamp_ntz")),
    },
    "employee_counts": {
        "negative_value": lambda: _any(["employee_count", "follower_count"], lambda c: c < 0),
        "time_in_seconds": lambda: _any(_times(ds.EMPLOYEE_COUNTS), lambda c: c < F.lit("1971-01-01").cast("timestamp_ntz")),
    },
}


def set_aside_implausible(store: TableStore, name: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed rows into the tables ``accepted_<name>`` and ``quarantined_<name>`` in one pass;
    the latter also names the checks that each row ``failed``.  The typed table stays as it is."""
    checks = [F.when(test(), F.lit(check)) for check, test in sorted(IMPLAUSIBLE[name].items())]
    judged = rows.withColumn("failed", F.array_compact(F.array(*checks)))
    path = store.write_version(judged.withColumn("good", F.size("failed") == 0), "typed", f"checked_{name}", partition_by="good")
    for good, table, kept in ((True, f"accepted_{name}", rows), (False, f"quarantined_{name}", judged)):
        part = f"{path}/good={str(good).lower()}"
        if not path_exists(store.spark, part):
            empty_folder_like(judged, part)
        store.point_table("typed", table, part, kept.schema.toDDL())
    return store.table("typed", f"accepted_{name}"), store.table("typed", f"quarantined_{name}")


# Reference SQL (DuckDB) over views named like the input tables ------------------

def _failed_duckdb(table: str, key: str, checks: dict[str, str]) -> str:
    cases = ", ".join(f"CASE WHEN {test} THEN '{name}' END" for name, test in sorted(checks.items()))
    return f"SELECT '{{}}' AS dataset, {key} AS id, list_filter([{cases}], lambda x: x IS NOT NULL) AS failed FROM {table}"


def _before_1971(spec: ds.Dataset) -> str:
    return f"least({', '.join(_times(spec))}) < TIMESTAMP '1971-01-01'"


IMPLAUSIBLE_ROWS_DUCKDB = with_typed_duckdb(jp="job_postings", ec="employee_counts") + f"""
SELECT * FROM ({_failed_duckdb("jp", "job_id", {
    "negative_value": "least(max_salary, med_salary, min_salary, views, applies) < 0", "pay_range": "min_salary > max_salary",
    "applies_over_views": "applies > views", "original_after_listed": "original_listed_time > listed_time",
    "time_in_seconds": _before_1971(ds.JOB_POSTINGS)}).format("job_postings")}
UNION ALL {_failed_duckdb("ec", "company_id", {
    "negative_value": "least(employee_count, follower_count) < 0",
    "time_in_seconds": _before_1971(ds.EMPLOYEE_COUNTS)}).format("employee_counts")}) WHERE len(failed) > 0"""
