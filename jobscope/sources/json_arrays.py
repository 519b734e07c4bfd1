"""Large files that each hold one outer JSON array, read in parts.

Spark reads a JSON file with an outer array in one task and holds its rows in memory.  Here the
file is read as text that ends at closing braces, which many tasks can share.  Whether a place lies
inside a string, and how many brackets are open there, follows from all text before it: a first
pass sums up each part of the file, and a second one cuts the parts into runs of whole elements.
Each run is then parsed as an array of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions.columns import json_document
from jobscope.sources.store import materialize

PART_BYTES = 32_000_000   # larger files are read in parts of this size
RUN_LENGTH = 1_000_000    # characters after which a run of elements ends
COMPRESSED = (".gz", ".bz2", ".zst", ".lz4", ".snappy", ".deflate")
ESCAPED = re.compile(r"\\.", re.DOTALL)


def text_to_braces(spark: SparkSession, file: str, part_bytes: int) -> RDD:
    """(offset, text) of each stretch of text before a closing brace, in file order."""
    return spark.sparkContext.newAPIHadoopFile(
        file, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text",
        conf={"textinputformat.record.delimiter": "}",
              "mapreduce.input.fileinputformat.split.maxsize": str(part_bytes)})


def set_large_apart(spark: SparkSession, path: str | list[str],
                    part_bytes: int = PART_BYTES) -> tuple[str | list[str], list[tuple[str, int]]]:
    """The files to read whole, and (file, size) of each large file that starts with an array."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .select("path", "length").collect())
    large = [(f.path, f.length) for f in files if f.length > part_bytes and not f.path.endswith(COMPRESSED)
             and text_to_braces(spark, f.path, part_bytes).first()[1].lstrip().startswith("[")]
    if not large:
        return path, []
    return sorted({f.path for f in files} - {file for file, _ in large}), large


def advance(text: str, inside: bool, depth: int) -> tuple[bool, int]:
    """Whether a string is open after ``text`` and how many brackets are, given both before it."""
    sections = ESCAPED.sub("", text).split('"')
    plain = "".join(sections[inside::2])
    opened = plain.count("{") + plain.count("[") - plain.count("}") - plain.count("]")
    return inside ^ (len(sections) % 2 == 0), depth + opened


def array_elements(spark: SparkSession, file: str, size: int, part_bytes: int = PART_BYTES) -> DataFrame | None:
    """The documents of one file with an outer array as variants (``raw_data``), or None if the
    file is not one valid array of documents."""
    stretches = text_to_braces(spark, file, part_bytes)

    def texts(rows: Iterable[tuple[int, str]]) -> Iterator[str]:
        for offset, text in rows:  # only the end of the file may lack the brace
            yield text + "}" if offset + len(text.encode()) < size else text

    def sum_up(part: int, rows: Iterable[tuple[int, str]]) -> Iterator[tuple]:
        """The change over a part that starts outside a string, and over one that starts inside:
        the state after it and the depths found between stretches."""
        states, found = [(False, 0), (True, 0)], [set(), set()]
        for text in texts(rows):
            states = [advance(text, *state) for state in states]
            for depths, (inside, depth) in zip(found, states):
                if not inside:
                    depths.add(depth)
        yield part, [(*state, depths) for state, depths in zip(states, found)]

    # For each part: the state at its start, and the part in which the run open there began.
    starts, inside, depth, began = {}, False, 0, -1
    for part, changes in sorted(stretches.mapPartitionsWithIndex(sum_up).collect(), key=lambda s: s[0]):
        starts[part] = inside, depth, began
        inside, change, depths = changes[inside]
        began = part if 1 - depth in depths else began
        depth += change

    def cut(part: int, rows: Iterable[tuple[int, str]]) -> Iterator[tuple[int, int, int, str]]:
        """Runs of elements as (part where it began, number there, this part, text); number 0 is
        the run still open at the end of a part, which the next parts go on with."""
        inside, depth, began = starts[part]
        held, length, number = [], 0, 0
        for text in texts(rows):
            held.append(text)
            length += len(text)
            inside, depth = advance(text, inside, depth)
            if not inside and depth == 1 and (number == 0 or length >= RUN_LENGTH):
                yield (part if number else began), number, part, "".join(held)
                held, length, number = [], 0, number + 1
        yield (part if number else began), 0, part, "".join(held)

    pieces = spark.createDataFrame(stretches.mapPartitionsWithIndex(cut), "began int, number int, part int, text string")
    runs = pieces.groupBy("began", "number").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("part", "text"))).getField("text"), "").alias("text"))
    first = F.col("began") == -1
    last = (F.col("began") == began) & (F.col("number") == 0)
    # Later runs start with a comma, so a 0 is put before it and dropped again.
    array = F.concat(F.when(first, "").otherwise("[0"), "text", F.when(last, "").otherwise("]"))
    elements = runs.select(first.alias("first"), F.posexplode_outer(json_document(array).cast("array<variant>")).alias("place", "raw_data"))
    documents = materialize(elements.where("first OR place > 0 OR place IS NULL").select("raw_data"), "json-array")
    is_document = F.coalesce(F.schema_of_variant("raw_data").startswith("OBJECT"), F.lit(False))
    return documents if documents.where(~is_document).isEmpty() else None
