"""Full refresh: raw files -> raw tables -> typed tables -> report views.

A run first writes a complete new version of every raw and typed table, then
repoints all catalog names, then (re)defines the five report views.  Until the
repointing step nothing readers see has changed, so a run that fails or is
stopped part-way leaves the previous tables in place, and running it again
produces exactly the tables of one clean run: nothing is appended, so nothing
can be doubled.

The eight datasets do not depend on one another, so each step is one Spark
job per dataset with no shuffle, submitted side by side; the only driver-side
work is the list of per-dataset counts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jobscope import datasets as ds
from jobscope.operators.clean import clean_dataset
from jobscope.plans.reports import REPORT_VIEWS, view_sql
from jobscope.sources.readers import (LoadResult, raw_table_ddl, read_json_lines, stage_csv,
                                      stage_json_arrays, stage_json_records)
from jobscope.sources.store import TableStore, new_stamp, path_exists

CSV = "csv"                  # CSV files with one header line; quoted fields may span lines
CSV_SINGLE_LINE = "csv_single_line"  # CSV files without newlines inside fields (splittable)
JSON_LINES = "json_lines"    # one JSON record per line
JSON_ARRAY = "json_array"    # files that each hold one outer array of documents, or one document


@dataclass(frozen=True)
class Source:
    """Where a dataset's raw files are and how they are laid out."""
    path: str | list[str]
    layout: str


def sources_under(base_uri: str, spark: SparkSession | None = None) -> dict[str, Source]:
    """The default layout: CSV datasets in ``<base>/<name>/``, JSON datasets as JSON
    Lines in ``<base>/<name>/``.  With a session, a single file ``<base>/<name>.csv`` or
    ``<base>/<name>.json`` (one outer array), or a folder of that name, is taken where there is one."""
    base = base_uri.rstrip("/")

    def source(spec: ds.Dataset) -> Source:
        file = f"{base}/{spec.name}.{spec.source}"
        if spark is not None and path_exists(spark, file):
            return Source(file, CSV if spec.source == "csv" else JSON_ARRAY)
        return Source(f"{base}/{spec.name}", CSV if spec.source == "csv" else JSON_LINES)

    return {spec.name: source(spec) for spec in ds.ALL}


def stage_dataset(store: TableStore, spec: ds.Dataset, source: Source, stamp: str) -> LoadResult:
    """Parse one dataset's files into a new raw version (not yet visible)."""
    if source.layout in (CSV, CSV_SINGLE_LINE):
        if spec.source != "csv":
            raise ValueError(f"{spec.name} is a JSON dataset")
        return stage_csv(store, spec, source.path, multi_line=source.layout == CSV, stamp=stamp)
    if source.layout in (JSON_LINES, JSON_ARRAY):
        if spec.source != "json":
            raise ValueError(f"{spec.name} is a CSV dataset")
        if source.layout == JSON_ARRAY:
            return stage_json_arrays(store, spec, source.path, stamp)
        return stage_json_records(store, spec, read_json_lines(store.spark, source.path), stamp)
    raise ValueError(f"unknown layout {source.layout!r}")


def typed_version(store: TableStore, spec: ds.Dataset, raw_path: str, stamp: str) -> tuple[str, str]:
    """Clean a staged raw version into a new typed version; strict conversions fail here.
    Returns the version's path and column list."""
    raw = store.spark.read.schema(raw_table_ddl(spec)).parquet(raw_path)
    typed = clean_dataset(raw, spec)
    return store.write_version(typed, "typed", spec.name, stamp=stamp), typed.schema.toDDL()


def publish_report_views(store: TableStore) -> list[str]:
    """Define the five report views over the store's typed tables."""
    typed_ns = store.namespace("typed")
    for name in REPORT_VIEWS:
        store.publish_view(name, view_sql(name, typed_ns))
    return list(REPORT_VIEWS)


def refresh_all(spark: SparkSession, sources: dict[str, Source],
                store: TableStore | None = None) -> DataFrame:
    """Load, clean and publish every dataset; return (dataset, loaded, rejected).

    Fails, leaving every earlier table in place, when a dataset has rejected
    records and no loaded ones, or when a strict conversion fails."""
    store = store or TableStore.for_session(spark)
    store.ensure_layers()
    stamp = new_stamp()
    # The datasets are independent: submit their jobs side by side so small datasets
    # do not wait for large ones (Spark runs concurrent jobs from driver threads).
    with ThreadPoolExecutor(max_workers=len(ds.ALL)) as pool:
        loads = dict(zip([s.name for s in ds.ALL], pool.map(
            lambda spec: stage_dataset(store, spec, sources[spec.name], stamp), ds.ALL)))
        for name, result in loads.items():
            if result.rejected > 0 and result.loaded == 0:
                raise RuntimeError(f"{name}: {result.rejected} records rejected and none loaded")
        typed_paths = dict(zip([s.name for s in ds.ALL], pool.map(
            lambda spec: typed_version(store, spec, loads[spec.name].path, stamp), ds.ALL)))
    for spec in ds.ALL:
        store.point_table("raw", spec.name, loads[spec.name].path, raw_table_ddl(spec))
        store.point_table("typed", spec.name, *typed_paths[spec.name])
    publish_report_views(store)
    rows = [(name, r.loaded, r.rejected) for name, r in loads.items()]
    return spark.createDataFrame(rows, "dataset string, loaded bigint, rejected bigint")


def refresh_from_files(spark: SparkSession, base_uri: str, store: TableStore | None = None) -> DataFrame:
    """Refresh everything from one location that holds a file (or a folder of files) for each
    dataset, named ``<dataset>.csv`` or ``<dataset>.json``; return (dataset, loaded, rejected,
    typed_rows)."""
    store = store or TableStore.for_session(spark)
    counts = refresh_all(spark, sources_under(base_uri, spark), store)
    typed = [(spec.name, store.table("typed", spec.name).count()) for spec in ds.ALL]
    return counts.join(spark.createDataFrame(typed, "dataset string, typed_rows bigint"), "dataset")


def catalog_counts(store: TableStore) -> DataFrame:
    """(layer, name, rows) for the 8 raw tables, 8 typed tables and 5 report views."""
    rows = []
    for layer in ("raw", "typed"):
        for spec in ds.ALL:
            rows.append((layer, spec.name, store.table(layer, spec.name).count()))
    for name in REPORT_VIEWS:
        rows.append(("report", name, store.table("report", name).count()))
    return store.spark.createDataFrame(rows, "layer string, name string, rows bigint")
