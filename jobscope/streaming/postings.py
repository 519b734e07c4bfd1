"""Streaming and incremental processing of arriving raw postings.

Raw posting files are read with Spark's file source, whose checkpoint records the files taken,
and typed exactly like the batch cleaning job.  Spark keeps all progress and state:

* Counts are streaming aggregations.  Their totals live in Spark's state store, and each batch
  replaces the published table with the new totals, so a batch that runs again after a failure
  publishes the same numbers.
* Loaded rows go through Spark's file sink, which lists only the files of finished batches.
* Latest versions are appended per batch and the newest one per posting is picked on reading,
  so neither the order of arrival nor a repeated batch matters.

Every job processes the files that have arrived and returns; a later run goes on from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from jobscope import datasets as ds
from jobscope.operators.clean import clean_csv_dataset
from jobscope.operators.joins import keyed_postings
from jobscope.sources.readers import MALFORMED, text_schema, with_null_tokens
from jobscope.sources.store import TableStore, path_exists

POSTING_COLUMNS = ds.JOB_POSTINGS.columns
LATEST_COLUMNS = "job_id bigint, listed_time timestamp_ntz, views bigint, title string, company_name string"


def read_posting_stream(spark: SparkSession, path: str, file_format: str = "csv",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw posting rows (27 text columns) from files arriving under ``path``.

    CSV files are parsed like the batch load (header, quoted multi-line fields);
    malformed records are dropped from the stream."""
    if file_format == "csv":
        reader = (spark.readStream.schema(text_schema(POSTING_COLUMNS, (MALFORMED,)))
                  .option("header", True).option("multiLine", True).option("escape", '"')
                  .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", MALFORMED))
    else:
        reader = spark.readStream.schema(text_schema(POSTING_COLUMNS))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.format(file_format).load(path)
    if file_format == "csv":
        rows = rows.where(F.col(MALFORMED).isNull()).drop(MALFORMED)
    return rows


def typed_postings(raw: DataFrame) -> DataFrame:
    """Typed posting rows, exactly as the batch cleaning job types them."""
    return clean_csv_dataset(raw, ds.JOB_POSTINGS)


def run_available(writer: DataStreamWriter, checkpoint: str, stop_after_batches: int | None = None) -> None:
    """Process all input that has arrived, or stop once so many batches of this run are done."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if stop_after_batches is None:
        query.awaitTermination()
        return
    while len(query.recentProgress) < stop_after_batches and not query.awaitTermination(0.2):
        pass
    query.stop()


def read_sink(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """The rows that finished batches wrote to ``path``; none if no batch has run yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema_ddl)
    return spark.read.schema(schema_ddl).parquet(path)


def publish_totals(totals: DataFrame, name: str, schema_ddl: str, checkpoint: str, store: TableStore,
                   report: Callable[[DataFrame], DataFrame] = lambda df: df,
                   stop_after_batches: int | None = None) -> DataFrame:
    """Run a streaming aggregation and replace the report table ``name`` after each batch.

    ``report`` turns the totals so far into the rows of the table.  A stream that starts anew
    also starts with an empty table."""
    if not (store.exists("report", name) and path_exists(store.spark, checkpoint)):
        store.replace_table("report", name, store.spark.createDataFrame([], schema_ddl))
    run_available(
        totals.writeStream.outputMode("complete").foreachBatch(
            lambda batch, _: store.replace_table("report", name, report(batch)) and None),
        checkpoint, stop_after_batches)
    return store.table("report", name)


def stream_postings_by_work_type(spark: SparkSession, source: str, checkpoint: str,
                                 store: TableStore | None = None, file_format: str = "csv",
                                 max_files_per_trigger: int | None = None,
                                 stop_after_batches: int | None = None) -> DataFrame:
    """Keep postings per formatted work type current as raw postings arrive."""
    rows = typed_postings(read_posting_stream(spark, source, file_format, max_files_per_trigger))
    totals = (rows.where("formatted_work_type IS NOT NULL AND job_id IS NOT NULL")
              .groupBy("formatted_work_type").agg(F.count(F.lit(1)).alias("nb_offres")))
    return publish_totals(totals, "stream_postings_by_work_type", "formatted_work_type string, nb_offres bigint",
                          checkpoint, store or TableStore.for_session(spark), stop_after_batches=stop_after_batches)


def stream_postings_by_industry(spark: SparkSession, source: str, industries: DataFrame,
                                checkpoint: str, store: TableStore | None = None,
                                file_format: str = "csv", max_files_per_trigger: int | None = None,
                                stop_after_batches: int | None = None) -> DataFrame:
    """Keep postings per company industry current as raw postings arrive; company industries
    are a fixed table.

    The stream counts postings per company, and each batch joins these totals to the industries:
    the largest employer is one row of the join, however many postings it has."""
    rows = typed_postings(read_posting_stream(spark, source, file_format, max_files_per_trigger))
    totals = keyed_postings(rows.where("job_id IS NOT NULL"), []).groupBy("company_id").agg(F.count(F.lit(1)).alias("n"))
    links = industries.select("company_id", "industry")

    def per_industry(companies: DataFrame) -> DataFrame:
        return companies.join(links, "company_id").groupBy("industry").agg(F.sum("n").alias("nb_offres"))

    return publish_totals(totals, "stream_postings_by_industry", "industry string, nb_offres bigint", checkpoint,
                          store or TableStore.for_session(spark), per_industry, stop_after_batches)


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per job id: the version with the later listing, then more views."""
    version = F.struct("listed_time", "views", "title", "company_name")
    return rows.where("job_id IS NOT NULL").groupBy("job_id").agg(F.max(version).alias("v")).select("job_id", "v.*")


def stream_latest_postings(spark: SparkSession, source: str, target: str, checkpoint: str,
                           file_format: str = "csv", max_files_per_trigger: int | None = None,
                           stop_after_batches: int | None = None) -> DataFrame:
    """Keep each posting's latest version as versions arrive in any order.

    A batch appends the latest of its own versions to the files under ``target``; the result
    picks the latest over all batches.  An older version that arrives late never wins."""
    rows = typed_postings(read_posting_stream(spark, source, file_format, max_files_per_trigger))
    run_available(
        rows.writeStream.foreachBatch(lambda batch, _: latest_versions(batch).write.mode("append").parquet(target)),
        checkpoint, stop_after_batches)
    return latest_versions(read_sink(spark, target, LATEST_COLUMNS))


def incremental_posting_load(spark: SparkSession, source: str, root: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             stop_after_batches: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Load newly arrived posting CSV files into a raw table and a typed table under ``root``.

    The typed table follows the raw one as a stream of its own.  Files loaded before are
    skipped, and a stopped run goes on where it stopped.  Returns the raw and typed tables."""
    raw_path, typed_path = f"{root}/raw", f"{root}/typed"
    arriving = with_null_tokens(read_posting_stream(spark, source, "csv", max_files_per_trigger), POSTING_COLUMNS)
    run_available(arriving.writeStream.format("parquet").option("path", raw_path), f"{checkpoint}/raw", stop_after_batches)
    raw = read_sink(spark, raw_path, ", ".join(f"{c} string" for c in POSTING_COLUMNS))
    if path_exists(spark, raw_path):
        loaded = typed_postings(read_posting_stream(spark, raw_path, "parquet", max_files_per_trigger))
        run_available(loaded.writeStream.format("parquet").option("path", typed_path), f"{checkpoint}/typed", stop_after_batches)
    return raw, read_sink(spark, typed_path, typed_postings(raw).schema.toDDL())


def stream_daily_postings_watermark(spark: SparkSession, source: str, checkpoint: str,
                                    lateness: str = "2 days", file_format: str = "csv",
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Posting rows per listing day from a postings stream.  A day is closed, and its
    count emitted once, when the event-time watermark (latest listing seen minus
    ``lateness``) passes its end; rows for a closed day are dropped."""
    typed = typed_postings(read_posting_stream(spark, source, file_format, max_files_per_trigger))
    # Event time as an instant at the same UTC wall clock, so days are UTC days.
    events = typed.where(F.col("listed_time").isNotNull()).select(
        F.timestamp_seconds(F.timestamp_diff(
            "SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("listed_time"))
        ).alias("event_time"))
    days = (events.withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", "1 day"))
            .agg(F.count(F.lit(1)).alias("posting_rows")))
    out = days.select(
        F.date_from_unix_date((F.unix_seconds(F.col("window.start")) / 86400).cast("int")).alias("listed_date"),
        F.col("posting_rows").cast("bigint"))
    path = f"{checkpoint}/days"
    run_available(out.writeStream.outputMode("append").format("parquet").option("path", path), f"{checkpoint}/query")
    return read_sink(spark, path, "listed_date date, posting_rows bigint")
