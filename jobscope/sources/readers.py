"""Readers for the raw inputs and the loads that turn them into raw tables.

CSV inputs are read as text columns bound by position (header names are
ignored), with Spark's permissive parser marking records whose field count is
wrong.  JSON inputs are read either as JSON Lines (one record per line, each
parsed into a variant document) or as files that each hold one outer array of
documents.

A load writes every parsed record once, split by status into a ``loaded`` and
a ``rejected`` folder of the same new table version.  Counting happens on that
written output, never on a re-parse, because Spark prunes CSV columns and would
otherwise skip the field-count check on a narrower read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope import datasets as ds
from jobscope.functions.columns import json_document, null_tokens
from jobscope.sources.json_arrays import PART_BYTES, array_elements, set_large_apart
from jobscope.sources.store import TableStore, empty_folder_like, path_exists

MALFORMED = "_malformed_record"
STATUS = "record_status"


def text_schema(columns: list[str], extra: tuple[str, ...] = ()) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in [*columns, *extra]])


def read_raw_csv(spark: SparkSession, path: str | list[str], columns: list[str],
                 multi_line: bool = True) -> DataFrame:
    """Parse CSV files (one header line, optional double quotes, doubled inner quotes)
    into text columns bound by position, plus a column holding any malformed record.

    ``multi_line`` lets quoted fields hold newlines; each such file is one task, so
    large inputs should come as many files.  Turn it off for single-line files to
    let Spark split them."""
    return (
        spark.read.schema(text_schema(columns, (MALFORMED,)))
        .option("header", True)
        .option("enforceSchema", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", MALFORMED)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .csv(path)
    )


def with_null_tokens(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn exactly ``NULL``, ``null`` and the empty string into NULL in ``columns``."""
    return df.select(*[null_tokens(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def read_json_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One record per line of text (``record`` column), not yet parsed."""
    return spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("value").alias("record"))


def accept_repeated_members(spark: SparkSession) -> None:
    """Let Spark's JSON parser take objects that name a member twice; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_records(records: DataFrame, record_column: str = "record") -> DataFrame:
    """Parse each record as one JSON value into a variant ``raw_data`` column.

    A record that is not valid JSON (or is missing) keeps ``raw_data`` NULL."""
    accept_repeated_members(records.sparkSession)
    return records.select(F.explode(F.array(json_document(record_column))).alias("raw_data"),
                          F.col(record_column).alias("record"))


def read_json_arrays(spark: SparkSession, path: str | list[str], members: list[str],
                     part_bytes: int = PART_BYTES) -> DataFrame:
    """Read files that each hold one outer JSON array of documents (or one bare
    document, or ``[]``), giving one row per element.

    Each named top-level member becomes a variant column: SQL NULL when the member
    is absent, a variant JSON null when it is present with value null.  Other
    members are not kept.  Arrays of more than ``part_bytes`` are read by several tasks."""
    whole, large = set_large_apart(spark, path, part_bytes)
    named = [F.variant_get("raw_data", f"$.{m}", "variant").alias(m) for m in members]
    rows = [_large_array(spark, file, size, part_bytes).select(*named, MALFORMED) for file, size in large]
    return reduce(DataFrame.union, [_whole_json_arrays(spark, whole, members)] * bool(whole) + rows)


def _large_array(spark: SparkSession, file: str, size: int, part_bytes: int) -> DataFrame:
    """The documents of one large array, or one row that names the file if it is malformed."""
    accept_repeated_members(spark)
    documents = array_elements(spark, file, size, part_bytes)
    if documents is None:
        return spark.range(1).select(F.lit(None).cast("variant").alias("raw_data"), F.lit(file).alias(MALFORMED))
    return documents.select("raw_data", F.lit(None).cast("string").alias(MALFORMED))


def _whole_json_arrays(spark: SparkSession, path: str | list[str], members: list[str]) -> DataFrame:
    """``read_json_arrays`` for files that one task each can read."""
    schema = T.StructType([T.StructField(m, T.VariantType()) for m in members]
                          + [T.StructField(MALFORMED, T.StringType())])
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", MALFORMED)
        .option("recursiveFileLookup", True)
        .json(path)
    )


@dataclass(frozen=True)
class LoadResult:
    dataset: str
    loaded: int
    rejected: int
    path: str            # folder of the loaded records (the raw table's location)

    @property
    def offered(self) -> int:
        return self.loaded + self.rejected


def _status(bad: Column) -> Column:
    return F.when(bad, F.lit("rejected")).otherwise(F.lit("loaded"))


def _stage(store: TableStore, name: str, parsed: DataFrame, stamp: str | None) -> tuple[str, int, int]:
    """Write parsed records once, split by status; return (loaded folder, loaded, rejected)."""
    version = store.write_version(parsed, "raw", name, partition_by=STATUS, stamp=stamp)
    spark = parsed.sparkSession
    counts = {}
    for status in ("loaded", "rejected"):
        path = f"{version}/{STATUS}={status}"
        exists = path_exists(spark, path)
        counts[status] = spark.read.parquet(path).count() if exists else 0
        if status == "loaded" and not exists:
            empty_folder_like(parsed.drop(STATUS), path)
    return f"{version}/{STATUS}=loaded", counts["loaded"], counts["rejected"]


def stage_csv(store: TableStore, spec: ds.Dataset, path: str | list[str],
              multi_line: bool = True, stamp: str | None = None) -> LoadResult:
    """Parse a CSV dataset into a new raw version: null tokens nulled, malformed
    records (wrong field count) set aside in the version's rejected folder."""
    parsed = read_raw_csv(store.spark, path, spec.columns, multi_line)
    staged = with_null_tokens(parsed, spec.columns).withColumn(
        STATUS, _status(F.col(MALFORMED).isNotNull()))
    loaded_path, loaded, rejected = _stage(store, spec.name, staged, stamp)
    return LoadResult(spec.name, loaded, rejected, loaded_path)


def stage_json_records(store: TableStore, spec: ds.Dataset, records: DataFrame,
                       stamp: str | None = None) -> LoadResult:
    """Parse JSON records (one per row of ``records.record``) into a new raw version;
    records that are not valid JSON go to the rejected folder."""
    staged = parse_json_records(records).select(
        "raw_data",
        F.when(F.col("raw_data").isNull(), F.col("record")).alias(MALFORMED),
        _status(F.col("raw_data").isNull()).alias(STATUS),
    )
    loaded_path, loaded, rejected = _stage(store, spec.name, staged, stamp)
    return LoadResult(spec.name, loaded, rejected, loaded_path)


def stage_json_arrays(store: TableStore, spec: ds.Dataset, path: str | list[str], stamp: str | None = None,
                      part_bytes: int = PART_BYTES) -> LoadResult:
    """Load files that each hold one outer array of documents into a new raw version, element
    by element, so a file may be of any size.  A file that is not valid JSON as a whole loads
    nothing and is one rejected record."""
    spark = store.spark.newSession()  # members may differ in case alone
    spark.conf.set("spark.sql.caseSensitive", "true")
    accept_repeated_members(spark)
    whole, large = set_large_apart(spark, path, part_bytes)
    rows = [_large_array(spark, file, size, part_bytes) for file, size in large]
    if whole:
        rows.append(_whole_array_documents(spark, spec, whole))
    staged = reduce(DataFrame.union, rows).withColumn(STATUS, _status(F.col(MALFORMED).isNotNull()))
    loaded_path, loaded, rejected = _stage(store, spec.name, staged, stamp)
    return LoadResult(spec.name, loaded, rejected, loaded_path)


def _whole_array_documents(spark: SparkSession, spec: ds.Dataset, path: str | list[str]) -> DataFrame:
    """The documents of files that one task each can read.  A first pass over the files finds the
    names of all members."""
    found = spark.read.options(multiLine=True, recursiveFileLookup=True, primitivesAsString=True,
                               columnNameOfCorruptRecord=MALFORMED).json(path).columns
    members = [name for name in dict.fromkeys([*spec.columns, *found]) if name != MALFORMED]
    quoted = [F.col("`{}`".format(name.replace("`", "``"))) for name in members]
    document = F.try_parse_json(F.to_json(F.struct(*quoted)))
    return _whole_json_arrays(spark, path, members).select(
        F.when(F.col(MALFORMED).isNull(), document).alias("raw_data"), MALFORMED)


def raw_table_ddl(spec: ds.Dataset) -> str:
    """Columns of a raw table: all text for CSV-born datasets, one variant for JSON."""
    if spec.source == "csv":
        return ", ".join(f"{c} STRING" for c in spec.columns)
    return "raw_data VARIANT"


def publish_raw(store: TableStore, spec: ds.Dataset, result: LoadResult) -> DataFrame:
    """Point the raw table at a staged version's loaded records."""
    store.point_table("raw", spec.name, result.path, raw_table_ddl(spec))
    return store.table("raw", spec.name)


def load_csv_dataset(store: TableStore, spec: ds.Dataset, path: str | list[str],
                     multi_line: bool = True) -> tuple[DataFrame, LoadResult]:
    """Load CSV files into the raw table of ``spec``, replacing any earlier one."""
    result = stage_csv(store, spec, path, multi_line)
    return publish_raw(store, spec, result), result


def load_json_dataset(store: TableStore, spec: ds.Dataset, records: DataFrame) -> tuple[DataFrame, LoadResult]:
    """Load JSON records into the raw table of ``spec``, replacing any earlier one."""
    result = stage_json_records(store, spec, records)
    return publish_raw(store, spec, result), result


def raw_documents(records: DataFrame, record_column: str = "raw_data") -> DataFrame:
    """Valid JSON records as variant documents, without writing anything (for jobs
    that read a raw text table directly).

    The parse sits in a one-element ``explode``: filters on the document cannot be
    pushed below a generator, so each record is parsed once instead of once per
    filter and projection that reads it."""
    accept_repeated_members(records.sparkSession)
    parsed = F.explode(F.array(json_document(record_column)))
    return records.select(parsed.alias("raw_data")).where(F.col("raw_data").isNotNull())
