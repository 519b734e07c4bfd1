"""Find words that stand together more often than their own frequencies suggest.

Phrases grow word by word.  The texts are first written as occurrence relations: the words
of each chunk of text in order, with marks between pieces (a phrase never crosses
punctuation or a line break).  Then, for every length, the relation is joined with itself
at adjacent places, the groups of equal phrases are counted over all chunks, and the
frequent ones go back to the chunks that hold them, where only places with frequent
phrases are extended to the next length.

A chunk sends each of its distinct phrases once, with a count, so a phrase that makes up a
large part of all text is a few numbers per chunk.  Phrases are dealt into groups by one
hash and told apart inside a group by another 64 bits; the number of groups grows with the
text, and so does the length of a phrase's key.

Everything is counted per language.  A missing text counts as empty, a missing language as
``und``; repeated rows count as often as they stand.  Empty tables give no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.elias_fano import open_arrays, write_arrays
from jobscope.llm.ngram_lm import Numbers, by_byte, from_bytes, texts_of
from jobscope.sources.store import materialize, new_stamp, shared_folder

CHUNK_WORDS = 1 << 22
BUCKET_WORDS = 1 << 21
TEXT_BYTES = 1 << 22
#: Pieces end at punctuation and line breaks, words at spaces and tabs.
PIECE_ENDS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
MIX = np.uint64(0x9E3779B97F4A7C15)


def parts_of(text: str | None) -> Iterator[bytes]:
    """The text with its pieces closed by dots, in parts of about ``TEXT_BYTES`` that hold whole pieces."""
    data = (text or "").encode().lower().translate(PIECE_ENDS) + b"."
    start = 0
    while start < len(data):
        end = data.rfind(b".", start, start + TEXT_BYTES) + 1 or data.find(b".", start + TEXT_BYTES) + 1
        yield data[start:end]
        start = end


class Chunk:
    """The words of some texts in one language, in order; word 0 stands between pieces."""

    def __init__(self, lang: str):
        self.lang, self.numbers, self.parts, self.size = lang, Numbers({b".": 0}), [], 0

    def add(self, data: bytes) -> int:
        words = data.replace(b".", b" . ").split()
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.size += len(words)
        return len(words)

    def write(self, folder: str) -> dict:
        words, seed = list(self.numbers), xxhash.xxh64_intdigest(self.lang.encode())
        codes = np.concatenate(self.parts)
        hashes = np.frombuffer(b"".join([xxhash.xxh3_128_digest(w, seed) for w in words]), "<u8").reshape(-1, 2)
        uri = f"{folder}/{new_stamp()}"
        packed = pa.compress(by_byte(codes, "<i4"), "zstd", asbytes=True)
        write_arrays(uri, {"codes": np.frombuffer(packed, np.uint8), "size": np.array([len(codes)]), "hashes": hashes, "ends": np.cumsum([len(w) for w in words]),
                           "words": np.frombuffer(b"".join(words), np.uint8)})
        return {"lang": self.lang, "n": int(np.count_nonzero(codes)), "uri": uri}


def write_chunks(batches: Iterator[pa.RecordBatch], folder: str, chunk_words: int) -> Iterator[pa.RecordBatch]:
    chunks: dict[str, Chunk] = {}
    held, number, task = 0, 0, TaskContext.get().partitionId() << 32

    def written(which: list[str]) -> pa.RecordBatch:
        nonlocal held, number
        rows = []
        for lang in which:
            chunk = chunks.pop(lang)
            held -= chunk.size
            rows.append({"chunk": task + number, **chunk.write(folder)})
            number += 1
        return pa.RecordBatch.from_pylist(rows)

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
            for data in parts_of(text):
                chunk = chunks.get(lang) or chunks.setdefault(lang, Chunk(lang))
                held += chunk.add(data)
                if held >= chunk_words:
                    yield written([max(chunks, key=lambda c: chunks[c].size)])
    if chunks:
        yield written(list(chunks))


class Places:
    """The places of a chunk and how often the phrase of each length that starts there occurs in
    all text; 0 if that is not frequent."""

    def __init__(self, uri: str, buckets: int):
        self.arrays, self.buckets = open_arrays(uri), buckets
        size = 4 * int(self.arrays["size"][0])
        self.codes = from_bytes(pa.decompress(self.arrays["codes"].tobytes(), size, "zstd", asbytes=True), "<i4")
        self.counts: list[np.ndarray] = []
        self.own: list[np.ndarray] = []

    def join(self) -> None:
        """Join the last phrases with the words after them.  The distinct new phrases are put in
        order of their bucket and key."""
        length, hashes = len(self.counts), self.arrays["hashes"]
        if length:
            last = self.counts[-1]
            at = np.flatnonzero((last[:-1] > 0) & (last[1:] > 0))
            self.keys, self.at = self.keys[np.searchsorted(self.at, at)], at
            self.keys = (self.keys * MIX) ^ (hashes[self.codes[self.at + length]] + np.uint64(length))
        else:
            self.at = np.flatnonzero(self.codes)
            self.keys = hashes[self.codes[self.at]]
        self.distinct, self.first, self.which, self.held = np.unique(
            self.keys[:, 0], return_index=True, return_inverse=True, return_counts=True)
        bucket = (self.keys[self.first, 1] % np.uint64(self.buckets)).astype(np.int64)
        self.order = np.argsort(bucket, kind="stable")
        self.bucket = bucket[self.order]

    def part(self, bucket: int) -> np.ndarray:
        """The phrases that lie in a bucket."""
        return self.order[slice(*np.searchsorted(self.bucket, [bucket, bucket + 1]))]

    def keep(self, answers: list[dict]) -> None:
        """Keep the places of frequent phrases.  ``answers`` tell which ones of each bucket are, how
        often they occur, and whether this chunk was the first to send them."""
        total, own = np.zeros(len(self.distinct), np.int64), []
        for answer in answers:
            part = self.part(answer["bucket"])
            frequent = part[np.unpackbits(np.frombuffer(answer["frequent"], np.uint8), count=len(part)).view(bool)]
            total[frequent] = from_bytes(answer["counts"])
            own.append(frequent[np.unpackbits(np.frombuffer(answer["first"], np.uint8), count=len(frequent)).view(bool)])
        counts = np.zeros(len(self.codes), np.int64)
        counts[self.at] = total[self.which]
        self.own.append(self.at[self.first[np.concatenate(own)]] if own else np.empty(0, np.int64))
        self.counts.append(counts)
        del self.distinct, self.first, self.which, self.held, self.order, self.bucket  # the next join needs the room

    def words(self, at: int, length: int) -> str:
        ends, text = self.arrays["ends"], self.arrays["words"]
        return " ".join(text[ends[c - 1] if c else 0:ends[c]].tobytes().decode() for c in self.codes[at:at + length].tolist())


GROUPS = "bucket long, chunk long, keys binary, counts binary"
FOUND = "chunk long, length int, bucket long, frequent binary, counts binary, first binary"


def chunks_with_counts(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[tuple[dict, Places]]:
    """Each chunk with the counts of its frequent phrases so far; rows come ordered by chunk and length."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=lambda row: row["chunk"]):
        chunk = next(group)
        places = Places(chunk["uri"], buckets)
        answers = {length: list(found) for length, found in groupby(group, key=lambda row: row["length"])}
        for length in range(1, max(answers, default=0) + 1):
            places.join()
            places.keep(answers.get(length, []))
        yield chunk, places


def send_groups(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The distinct phrases of the next length in every chunk, with their counts."""
    for chunk, places in chunks_with_counts(batches, buckets):
        places.join()
        for bucket in np.unique(places.bucket).tolist():
            part = places.part(bucket)
            yield pa.RecordBatch.from_pylist([{"bucket": bucket, "chunk": chunk["chunk"], "keys": by_byte(places.distinct[part]),
                                               "counts": by_byte(places.held[part])}])


def count_groups(batches: Iterator[pa.RecordBatch], length: int, least: int) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each bucket's phrases and tell their chunks which ones are frequent."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for bucket, group in groupby(rows, key=lambda row: row["bucket"]):
        chunks, keys, counts = zip(*[(row["chunk"], from_bytes(row["keys"]), from_bytes(row["counts"])) for row in group])
        _, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        total = np.bincount(which, np.concatenate(counts)).astype(np.int64)
        leading = np.zeros(len(which), bool)
        leading[first] = True
        start, done = 0, []
        for chunk, sent in zip(chunks, keys):
            held, leads = total[which[start:start + len(sent)]], leading[start:start + len(sent)]
            frequent = held >= least
            if frequent.any():
                done.append({"chunk": chunk, "length": length, "bucket": bucket, "frequent": np.packbits(frequent).tobytes(),
                             "counts": by_byte(held[frequent]), "first": np.packbits(leads[frequent]).tobytes()})
            start += len(sent)
        if done:
            yield pa.RecordBatch.from_pylist(done, pa.schema([
                ("chunk", pa.int64()), ("length", pa.int32()), ("bucket", pa.int64()),
                ("frequent", pa.binary()), ("counts", pa.binary()), ("first", pa.binary())]))


def weakest_cut(a: int, parts: list[tuple[int, int]]) -> tuple[int, int, int]:
    """(score, l, r) of the cut that binds a phrase least: a million times a² / (l * r)."""
    return min(((1_000_000 * a * a // (left * right), left, right) for left, right in parts), key=lambda cut: cut[0])


def phrases(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """All frequent phrases of two words or more, each from the chunk that sent it first."""
    for chunk, places in chunks_with_counts(batches, buckets):
        done = []
        for length in range(2, len(places.counts) + 1):
            for at in places.own[length - 1].tolist():
                a = int(places.counts[length - 1][at])
                cuts = [(int(places.counts[k - 1][at]), int(places.counts[length - k - 1][at + k])) for k in range(1, length)]
                score, left, right = weakest_cut(a, cuts)
                done.append((chunk["lang"], places.words(at, length), length, a, left, right, score))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["lang", "phrase", "length", "a", "l", "r", "score"])


def collocations(docs: DataFrame, max_words: int = 3, least: int = 10, inside_percent: int = 50, top: int = 2000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of every language by how strongly they bind.

    Phrases have two to ``max_words`` words and occur ``least`` times or more.  One that mostly
    occurs inside a longer such phrase (``inside_percent`` of the time) is left out.  ``a``, ``l``
    and ``r`` count the phrase and the two parts of its weakest cut, ``n`` all words of the language."""
    spark = docs.sparkSession
    folder = f"{shared_folder(spark)}/jobscope-occurrences/{new_stamp()}"
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    rows = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    chunks = materialize(rows.mapInArrow(lambda b: write_chunks(b, folder, CHUNK_WORDS), "chunk long, lang string, n long, uri string"), "occurrences")
    buckets = (chunks.agg(F.sum("n")).first()[0] or 0) // BUCKET_WORDS + 1
    held = chunks.select("*", F.lit(0).alias("length"))

    def by_chunk() -> DataFrame:
        return held.repartition("chunk").sortWithinPartitions("chunk", "length")

    for length in range(1, max_words + 1):
        groups = by_chunk().mapInArrow(lambda b: send_groups(b, buckets), GROUPS)
        found = groups.repartition("bucket").sortWithinPartitions("bucket", "chunk").mapInArrow(
            lambda b, length=length: count_groups(b, length, least), FOUND)
        held = held.unionByName(materialize(found, f"frequent-{length}"), allowMissingColumns=True)
    found = materialize(by_chunk().mapInArrow(
        lambda b: phrases(b, buckets), "lang string, phrase string, length long, a long, l long, r long, score long"), "phrases")

    # Every shorter phrase inside a longer one, with the longer one's count.
    words, length = F.split("phrase", " "), F.col("length").cast("int")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), length - 1), lambda k: F.transform(
        F.sequence(F.lit(1), length - k + 1), lambda i: F.array_join(F.slice(words, i, k), " "))))
    longer = found.where("length > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("outer_a")).groupBy(
        "lang", "phrase").agg(F.max("outer_a").alias("outer_a"))
    kept = found.join(longer, ["lang", "phrase"], "left").where(
        F.col("outer_a").isNull() | (100 * F.col("outer_a") < inside_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(chunks.groupBy("lang").agg(F.sum("n").alias("n"))), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
