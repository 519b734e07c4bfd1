"""Input tables as received: one Parquet table per dataset in an input folder.

The raw tables hold the files' fields exactly as written: every CSV field as
text, every JSON record as text in ``raw_data``.  ``typed`` gives the cleaned
version of a dataset as a lazy DataFrame, for jobs that do not need the typed
table written first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope import datasets as ds
from jobscope.operators.clean import clean_csv_dataset, clean_json_dataset
from jobscope.sources.readers import raw_documents


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The input table ``name`` of ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def input_version(spark: SparkSession, folder: str, name: str) -> str:
    """A checksum of the names, sizes and times of an input table's files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{folder.rstrip('/')}/{name}.parquet")
    one = F.xxhash64("path", "length", F.col("modificationTime").cast("double"))
    return str(files.agg(F.concat_ws("-", F.count("*"), F.sum(one.cast("decimal(38,0)")))).first()[0])


def typed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The typed rows of dataset ``name``, cleaned on the fly from its input table.

    JSON records that are not valid JSON are left out, as a load would set them aside."""
    spec = ds.BY_NAME[name]
    raw = read_input(spark, folder, name)
    if spec.source == "csv":
        return clean_csv_dataset(raw, spec)
    return clean_json_dataset(raw_documents(raw), spec)
