"""Remove every byte of a text that lies in a string of 100 bytes standing earlier.

"Earlier" is a smaller document id, or the same document and an earlier start.  The
steps:

1. Equal texts are one text, at their smallest id; the others are removed whole.
2. Every 100-byte window has an anchor, the 32 bytes in it with the smallest hash, so
   equal windows have equal anchors.  Anchors that occur once are done with.
3. Neighbouring windows with one anchor form a piece.  Of equal pieces all but the
   earliest are removed whole.  Steps 2 and 3 settle what they can within each task
   first, so an anchor or piece that many texts share sends a row per task, not per text.
4. Different pieces with one anchor meet in one task, which merges the Burrows-Wheeler
   transforms of its shards (see ``interleave``) and reads repeated windows from it.

Only step 4 needs pieces side by side, and it sees just the borders of repeated
passages.  Where an anchor has more than ``MANY_PIECES`` different pieces, its windows are
grouped by their bytes instead, which needs no common task.  Every step covers all
texts whole; long ones are read in overlapping slices.

A missing text counts as empty.  Rows without an id stand after all others.  Repeated
rows are not earlier than each other and lose the same bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from jobscope.llm.interleave import LENGTH, ODD, hash_24, repeats, words_at
from jobscope.llm.quality_rules import free_name
from jobscope.sources.store import materialize, new_stamp, shared_folder

ANCHOR = 32
KEY_BITS = (1 << 48) - 1  # keys only pick candidates: shorter ones travel lighter
SLICE_BYTES = 1 << 20
MERGE_BYTES = 1 << 21
SETTLED_ROWS = 1 << 21
MANY_PIECES = 10_000
LAST = (1 << 63) - 1


# Anchors ------------------------------------------------------------------------------
def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in every window of ``width`` neighbours."""
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    return np.minimum(values[:len(values) - (width - covered)], values[width - covered:]) if covered < width else values


def pieces_of(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """All pieces of the texts: (text number, start, length, anchor hash) arrays."""
    parts, owners, offsets, size = [], [], [], 0
    for number, text in enumerate(texts):
        for at in range(0, max(len(text) - LENGTH + 1, 0), SLICE_BYTES):
            part = text[at:at + SLICE_BYTES + LENGTH - 1]
            parts.append(part)
            owners.append(number)
            offsets.append(at)
            size += len(part)
            if size >= SLICE_BYTES:
                yield pieces_in(parts, owners, offsets)
                parts, owners, offsets, size = [], [], [], 0
    if parts:
        yield pieces_in(parts, owners, offsets)


def pieces_in(parts: list[bytes], owners: list[int], offsets: list[int]) -> tuple:
    data = np.frombuffer(b"".join(parts) + bytes(ANCHOR), np.uint8)
    count = len(data) - ANCHOR
    hashes, places = (hash_24(data, count) + words_at(data, 24, count)) * ODD[3], np.uint64((1 << 24) - 1)
    # Of equal hashes in a window the first counts, so the choice depends on the bytes only.
    least = smallest_in_windows((hashes & ~places) | np.arange(count, dtype="<u8"), LENGTH - ANCHOR + 1)
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes)
    number = np.repeat(np.arange(len(parts)), sizes)[:count - LENGTH + 1]
    inside = np.arange(len(number)) + LENGTH <= ends[number]
    least = least[:len(number)]
    change = np.ones(len(number), dtype=bool)
    change[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]) | (number[1:] != number[:-1])
    first = np.flatnonzero(change)
    windows = np.diff(np.append(first, len(number)))
    first, windows = first[inside[first]], windows[inside[first]]
    owner = number[first]
    start = first - (ends - sizes)[owner] + np.array(offsets)[owner]
    return np.array(owners)[owner], start, windows + LENGTH - 1, (hashes[least[first] & places] >> np.uint64(16)).view("<i8")


def anchors_of_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, text_key, state) of every piece.  State 0: its anchor is single in this task;
    1: it stands for an anchor that came up several times; else: it is another of those."""
    anchors, owners, size = [], [], 0

    def settled() -> pa.RecordBatch:
        anchor, text = np.concatenate(anchors), np.concatenate(owners)
        order = np.argsort(anchor)
        anchor, text = anchor[order], text[order]
        again = np.zeros(len(anchor), dtype=bool)
        again[1:] = anchor[1:] == anchor[:-1]
        state = np.where(again, text | 2, 0)
        state[:-1][again[1:] & ~again[:-1]] = 1
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, text, state)], names=["anchor", "text_key", "state"])

    for batch in batches:
        keys = batch.column(0).to_numpy()
        for owner, _, _, anchor in pieces_of(batch.column(1).to_pylist()):
            anchors.append(anchor)
            owners.append(keys[owner])
            size += len(anchor)
            if size >= SETTLED_ROWS:
                yield settled()
                anchors, owners, size = [], [], 0
    if size:
        yield settled()


def shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose anchor came up several times in a task or in several tasks; single ones
    and the stand-ins of others arrive side by side, ordered by anchor."""
    waiting, known = None, False  # the last row with state 0 or 1, and whether its anchor is shared
    for batch in batches:
        anchor, text, state = (c.to_numpy() for c in batch.columns)
        side = state < 2
        same = np.zeros(len(anchor), dtype=bool)
        rows = np.flatnonzero(side)
        equal = anchor[rows[1:]] == anchor[rows[:-1]]
        same[rows[1:]] |= equal
        same[rows[:-1]] |= equal
        kept_anchor, kept_text = [], []
        if len(rows) and waiting:
            if anchor[rows[0]] == waiting[0]:
                same[rows[0]] = True
                known = True
            if known:
                kept_anchor.append([waiting[0]])
                kept_text.append([waiting[1]])
        kept = same | (state > 0)
        if len(rows):
            last = rows[-1]
            waiting, known = (int(anchor[last]), int(text[last])), bool(kept[last])
            kept[last] = False
        kept_anchor.append(anchor[kept])
        kept_text.append(text[kept])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (kept_text, kept_anchor)],
                                         names=["text_key", "anchor"])
    if waiting and known:
        yield pa.RecordBatch.from_arrays([pa.array([waiting[1]]), pa.array([waiting[0]])], names=["text_key", "anchor"])


PIECE = {"anchor": pa.int64(), "digest": pa.int64(), "text_key": pa.int64(), "place": pa.int64(), "start": pa.int64(),
         "length": pa.int64(), "copy": pa.bool_()}


def shared_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of each text whose anchor is in the text's list of shared anchors; ``copy`` marks
    those that an earlier piece of this task equals."""
    found, size = [], 0

    def settled() -> pa.RecordBatch:
        anchor, digest, text, place, start, length = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((start, place, digest))
        digest, place, start = digest[order], place[order], start[order]
        head = np.ones(len(digest), dtype=bool)
        head[1:] = digest[1:] != digest[:-1]
        leader = np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))
        copy = (place != place[leader]) | (start != start[leader])
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (
            anchor[order], digest, text[order], place, start, length[order], copy)], names=list(PIECE))

    for batch in batches:
        keys, place, texts, lists = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_pylist(), batch.column(3)
        sizes = lists.value_lengths().to_numpy()
        # (text, anchor) pairs, mixed into one number each; a false match only adds a candidate.
        listed = lists.flatten().to_numpy() ^ np.repeat(np.arange(len(sizes)) << 46, sizes)
        for owner, start, length, anchor in pieces_of(texts):
            kept = np.isin(anchor ^ (owner << 46), listed)
            owner, start, length, anchor = owner[kept], start[kept], length[kept], anchor[kept]
            digests = b"".join([xxhash.xxh64_digest(texts[o][s:s + n]) for o, s, n in zip(
                owner.tolist(), start.tolist(), length.tolist())])
            found.append((anchor, np.frombuffer(digests, ">i8").astype("<i8"), keys[owner], place[owner], start, length))
            size += len(anchor)
        if size >= SETTLED_ROWS:
            yield settled()
            found, size = [], 0
    if size:
        yield settled()


def border_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed pieces of each text."""
    for batch in batches:
        rows = [(b["anchor"], key, place, b["start"], data[b["start"]:b["start"] + b["length"]], b["different"])
                for key, place, data, borders in zip(*(c.to_pylist() for c in batch.columns)) for b in borders]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)],
                                             names=["anchor", "text_key", "place", "start", "piece", "different"])


# Repeated windows ---------------------------------------------------------------------
def later_windows(rows: pa.Table) -> pa.RecordBatch:
    """Byte ranges of windows that another piece of the same anchor holds earlier."""
    pieces = rows["piece"].to_pylist()
    number, offset, group = repeats(pieces)
    place, start = rows["place"].to_numpy()[number], rows["start"].to_numpy()[number] + offset
    order = np.lexsort((start, place, group))
    number, group, place, start = number[order], group[order], place[order], start[order]
    head = np.ones(len(group), dtype=bool)
    head[1:] = group[1:] != group[:-1]
    leader = np.maximum.accumulate(np.where(head, np.arange(len(group)), 0))
    later = (place != place[leader]) | (start != start[leader])
    number, start = number[later], start[later]
    order = np.lexsort((start, number))
    number, start = number[order], start[order]
    split = np.ones(len(number), dtype=bool)
    split[1:] = (number[1:] != number[:-1]) | (start[1:] > start[:-1] + 1)
    begins = np.flatnonzero(split)
    ends = np.append(begins[1:], len(number)) - 1 if len(begins) else begins
    return pa.RecordBatch.from_arrays(
        [pa.array(rows["text_key"].to_numpy()[number[begins]]), pa.array(rows["place"].to_numpy()[number[begins]]),
         pa.array(start[begins]), pa.array(start[ends] + LENGTH)], names=["text_key", "place", "begin", "end"])


def merge_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge all pieces of a few anchors at a time; rows arrive ordered by anchor."""
    held, size = [], 0

    def whole_anchors(last: bool) -> tuple[pa.Table, pa.Table]:
        rows = pa.Table.from_batches(held).combine_chunks()
        anchor = rows["anchor"].to_numpy()
        cut = len(anchor) if last else int(np.searchsorted(anchor, anchor[-1]))
        return rows.slice(0, cut), rows.slice(cut)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size >= MERGE_BYTES:
            ready, rest = whole_anchors(last=False)
            held, size = rest.to_batches(), 0 if ready.num_rows else size // 2
            if ready.num_rows:
                yield later_windows(ready)
    if held:
        yield later_windows(whole_anchors(last=True)[0])


def later_by_bytes(pieces: DataFrame) -> DataFrame:
    """``later_windows`` for anchors with very many pieces: group windows by their bytes."""
    windows = pieces.select("anchor", "text_key", "place", "start", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.octet_length("piece") - LENGTH + 1),
        lambda i: F.sha2(F.substring("piece", i, F.lit(LENGTH)), 256))).alias("offset", "window"))
    windows = windows.withColumn("begin", F.col("start") + F.col("offset"))
    first = windows.groupBy("anchor", "window").agg(F.min(F.struct("place", "begin")).alias("first"))
    return windows.join(first, ["anchor", "window"]).where(F.struct("place", "begin") > F.col("first")).select(
        "text_key", "place", "begin", (F.col("begin") + LENGTH).alias("end"))


# Whole tables -------------------------------------------------------------------------
def text_bytes(text: str) -> Column:
    return F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")


def with_place(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Add ``_digest`` (of the text) and ``_place`` (the id, missing ones last)."""
    return docs.withColumns({"_digest": F.sha2(text_bytes(text), 256),
                             "_place": F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(LAST))})


def distinct_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per different text of at least ``LENGTH`` bytes, at its smallest id, in a table
    bucketed by ``text_key``: later joins on that key move only their other side."""
    spark = docs.sparkSession
    placed = with_place(docs.select(f"`{doc_id}`", f"`{text}`"), doc_id, text).where(F.octet_length(text_bytes(text)) >= LENGTH)
    first = placed.groupBy("_digest").agg(F.min("_place").alias("_place"))
    key = F.xxhash64("_digest", "_place").bitwiseAND(F.lit(KEY_BITS)).alias("text_key")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = placed.select(key, F.col("_place").alias("place"), F.col("_digest").alias("digest"),
                          text_bytes(text).alias("data")).repartition(buckets, "text_key")
    kept = texts.join(first.select(key).hint("shuffle_hash"), "text_key", "left_semi")
    name = f"jobscope_texts_{uuid.uuid4().hex}"
    path = f"{shared_folder(spark)}/jobscope-intermediate/texts-{new_stamp()}"
    kept.write.bucketBy(buckets, "text_key").option("compression", "zstd").option("path", path).saveAsTable(name)
    table = spark.table(name)
    table.schema  # resolved: the frame keeps reading the files without the catalog's entry
    spark.sql(f"DROP TABLE {name}")
    return table


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """(``text_key``, ``place``, ``begin``, ``end``): byte ranges to remove; they may overlap."""
    anchors = texts.select("text_key", "data").mapInArrow(anchors_of_split, "anchor long, text_key long, state long")
    met = anchors.repartition("anchor", F.when(F.col("state") < 2, 0).otherwise(F.col("state")))
    shared = met.sortWithinPartitions("anchor").mapInArrow(shared_anchors, "text_key long, anchor long")
    lists = shared.groupBy("text_key").agg(F.collect_set("anchor").alias("anchors"))
    pieces = texts.join(lists.hint("shuffle_hash"), "text_key").select("text_key", "place", "data", "anchors").mapInArrow(
        shared_pieces, "anchor long, digest long, text_key long, place long, start long, length long, copy boolean")

    rank = F.rank().over(Window.partitionBy("anchor", "digest").orderBy("place", "start"))
    ranked = materialize(pieces, "pieces")
    first = materialize(ranked.where("NOT copy").withColumn("rank", rank), "first-pieces")
    ends = ["text_key", "place", F.col("start").alias("begin"), (F.col("start") + F.col("length")).alias("end")]
    copies = ranked.where("copy").select(*ends).unionByName(first.where("rank > 1").select(*ends))

    several = first.where("rank = 1").groupBy("anchor").agg(F.count("*").alias("different")).where("different > 1")
    borders = first.where("rank = 1").join(several, "anchor").groupBy("text_key", F.col("place").alias("_at")).agg(
        F.collect_set(F.struct("anchor", "start", "length", "different")).alias("borders"))
    cut_out = texts.join(borders.hint("shuffle_hash"), "text_key").where("place = _at").select(
        "text_key", "place", "data", "borders").mapInArrow(
        border_pieces, "anchor long, text_key long, place long, start long, piece binary, different long")
    cut_out = materialize(cut_out, "borders")
    merged = cut_out.where(F.col("different") <= MANY_PIECES).drop("different").repartition("anchor").sortWithinPartitions(
        "anchor").mapInArrow(merge_split, "text_key long, place long, begin long, end long")
    return copies.unionByName(merged).unionByName(later_by_bytes(cut_out.where(F.col("different") > MANY_PIECES)))


def cut_ranges(data: bytes, ranges: list[dict]) -> tuple[int, int, bytes]:
    """(bytes removed, runs they form, the remaining bytes) for ranges that may overlap."""
    kept, spans, at = [], 0, -1
    for r in sorted(ranges, key=lambda r: (r["begin"], r["end"])):
        if r["begin"] > at:
            kept.append(data[max(at, 0):r["begin"]])
            spans += 1
        at = max(at, r["end"])
    rest = b"".join([*kept, data[max(at, 0):]])
    return len(data) - len(rest), spans, rest


@pandas_udf(StringType())
def as_text(data: pd.Series) -> pd.Series:
    """The bytes as text; characters that a cut went through are dropped."""
    return data.map(lambda b: None if b is None else bytes(b).decode("utf-8", "ignore"))


def drop_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the texts; rows that lose all text go."""
    found = with_repeats_removed(docs, doc_id, text)
    left = F.when(F.col("kept").isNull(), F.col(f"`{text}`")).otherwise(as_text("kept"))
    return found.where("n_removed < n_bytes OR n_bytes = 0").withColumn(text, left).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def cut_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"digest": pa.string(), "removed": pa.int64(), "spans": pa.int64(), "kept": pa.binary()}
    for batch in batches:
        digest, data, ranges = (column.to_pylist() for column in batch.columns)
        rows = [(d, *cut_ranges(text, r)) for d, text, r in zip(digest, data, ranges)]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())],
                                         names=list(kinds))


def cut_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digest_only: bool = False) -> DataFrame:
    """Texts that lose bytes: the text's ``digest``, the number of bytes ``removed``, the
    ``spans`` they form and the ``kept`` bytes, or only the SHA-256 of these."""
    texts = distinct_texts(docs, doc_id, text)
    ranges = repeated_ranges(texts).groupBy("text_key", F.col("place").alias("_at")).agg(
        F.collect_set(F.struct("begin", "end")).alias("ranges"))
    cut = texts.join(ranges.hint("shuffle_hash"), "text_key").where("place = _at").select(
        "digest", "data", "ranges").mapInArrow(cut_split, "digest string, removed long, spans long, kept binary")
    kept = F.sha2("kept", 256) if digest_only else F.col("kept")
    return materialize(cut.select("digest", "removed", "spans", kept.alias("kept")), "cut-texts")


#: Names that the steps below give to columns of their own.
HELPERS = ("_digest", "_place", "_size", "_first", "digest", "removed", "spans")


def with_repeats_removed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         digest_only: bool = False) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` to every row.

    ``kept`` holds the remaining bytes, or null where nothing was removed; with
    ``digest_only`` it is the SHA-256 of the remaining bytes, and the text column goes.
    Columns that already have these names are replaced."""
    new = ("n_bytes", "n_removed", "n_spans", "kept")
    aside = {c: free_name(docs, f"_{c}_") for c in docs.columns if c.lower() in HELPERS and c not in (doc_id, text)}
    docs = docs.withColumnsRenamed(aside)
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in new and not (digest_only and c == text)]
    placed = with_place(docs, doc_id, text).select(*rest, "_digest", "_place", F.octet_length(text_bytes(text)).cast(
        "long").alias("_size"))
    first = placed.where(F.col("_size") >= LENGTH).groupBy("_digest").agg(F.min("_place").alias("_first"))
    cut = cut_texts(docs, doc_id, text, digest_only).dropDuplicates(["digest"])
    found = placed.join(first.join(cut, F.col("_digest") == F.col("digest"), "left").drop("digest"), "_digest", "left")
    copy = F.col("_place") > F.col("_first")
    whole, nothing = (F.col("_digest"), F.sha2(F.lit(b""), 256)) if digest_only else (F.lit(None), F.lit(b""))
    return found.select(*rest, F.col("_size").alias("n_bytes"),
                        F.when(copy, F.col("_size")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
                        F.when(copy, 1).otherwise(F.coalesce("spans", F.lit(0))).cast("long").alias("n_spans"),
                        F.when(copy, nothing).otherwise(F.coalesce("kept", whole)).alias("kept")).withColumnsRenamed(
                            {name: column for column, name in aside.items()})
