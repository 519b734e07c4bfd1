"""Score texts with a word n-gram model kept as a compact trie.

The first level of the trie holds every training word as a 64-bit hash with its exact
count; the second holds, for every word, the words that follow it.  Hashes and the
pointers between the levels are Elias-Fano sequences; discounted probabilities are
quantised to one byte.  Each level lies in files in the shared folder, which scoring tasks
map into memory.

Texts are read twice: once to count their words and once to write them down as word
numbers, from which pairs are counted and texts are scored.  A task sends each of its
distinct pairs once, with a count, packed with others of the same range.  Ranges hold about
``RANGE_PAIRS`` pairs each; the followers of a very frequent word make up several ranges.

Probabilities interpolate discounted pair counts with the word's own: a word never seen
keeps a share of the mass.  Every pair seen in training is kept, however rare.  Word numbers
have 32 bits; a model stops with an error at 2**32 - 1 different words.

Words are runs of characters other than ASCII white space, A-Z lower-cased; every text is
closed by an end token, which is also what its first word follows.  A missing text counts
as empty and has just that token.  Repeated rows count as often as they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.elias_fano import EliasFano, map_arrays, successor, write_arrays
from jobscope.sources.store import materialize, new_stamp, shared_folder

ADDED = 0.1
DISCOUNT = 0.75
CHUNK_TOKENS = 1 << 20
RANGE_PAIRS = 1 << 21
TEXTS_AT_ONCE = 256
TOP = 1 << 63
UNKNOWN = (1 << 32) - 1


def by_byte(numbers: np.ndarray, kind: str = "<u8") -> bytes:
    """Numbers with all their first bytes ahead of all second ones and so on.  Small or ascending
    numbers take little room that way once they are compressed."""
    return np.ascontiguousarray(numbers.astype(kind)[:, None].view(np.uint8).T).tobytes()


def from_bytes(data: bytes, kind: str = "<u8") -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind)[:, 0]


class Numbers(dict):
    """Numbers words in the order in which they first come up."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def texts_of(column: pa.Array) -> Iterator[str | None]:
    """The texts of a batch, of which only a few are Python strings at a time."""
    for at in range(0, len(column), TEXTS_AT_ONCE):
        yield from column.slice(at, TEXTS_AT_ONCE).to_pylist()


def token_chunks(texts: Iterator[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of whole texts: (word number of every token, tokens per text, hash of every word).
    Word 0 is the end token."""
    numbers, parts, sizes, total = Numbers({b"": 0}), [], [], 0

    def chunk() -> tuple:
        digests = b"".join([xxhash.xxh64_digest(w) for w in numbers])
        return np.concatenate(parts), np.array(sizes), (np.frombuffer(digests, ">u8") >> np.uint64(1)).astype(np.int64)

    for text in texts:
        words = (text or "").encode().lower().split()
        words.append(b"")
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        sizes.append(len(words))
        total += len(words)
        if total >= CHUNK_TOKENS:
            yield chunk()
            numbers, parts, sizes, total = Numbers({b"": 0}), [], [], 0
    if parts:
        yield chunk()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens, _, words in token_chunks(texts_of(batch.column(0))):
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.bincount(tokens, minlength=len(words)))],
                                             names=["word", "count"])


@dataclass(frozen=True)
class Words:
    """The first level of the trie: for each of its files, in order, the first hash and the first
    word number; and the totals over the training texts."""

    files: tuple[tuple[int, int, str], ...]
    tokens: int
    distinct: int

    def chance(self, counts: np.ndarray) -> np.ndarray:
        return (counts + ADDED) / (self.tokens + ADDED * (self.distinct + 1))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word."""
        ids = np.full(len(hashes), UNKNOWN, dtype=np.uint32)
        order = np.argsort(hashes)
        for (_, base, uri), mine in self.split(hashes[order], 0):
            at = EliasFano(map_arrays(uri), "hash").find(hashes[order[mine]].astype("<u8"))
            ids[order[mine][at >= 0]] = at[at >= 0] + base
        return ids

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Training counts of words given by number, in ascending order; 0 for unknown ones."""
        counts, known = np.zeros(len(ids), dtype=np.int64), np.searchsorted(ids, UNKNOWN)
        for (_, base, uri), mine in self.split(ids[:known], 1):
            counts[mine] = map_arrays(uri)["count"][ids[mine] - base]
        return counts

    def split(self, values: np.ndarray, by: int) -> Iterator[tuple[tuple[int, int, str], slice]]:
        """Each file with the part of the ascending values that belongs to it."""
        ends = np.append(np.searchsorted(values, np.array([f[by] for f in self.files[1:]], values.dtype)), len(values))
        for file, start, end in zip(self.files, np.append(0, ends), ends):
            if start < end:
                yield file, slice(start, end)


@dataclass(frozen=True)
class Model:
    """The whole trie: its words, the first pair and the place of each file of pairs, and how many
    followers words have whose pairs lie in several files."""

    words: Words
    firsts: np.ndarray
    files: tuple[str, ...]
    spread: dict[int, int]

    @property
    def tokens(self) -> int:
        return self.words.tokens

    @property
    def distinct(self) -> int:
        return self.words.distinct

    def find_pairs(self, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The discounted probability of each word after the one before it (0: no such pair), and how
        many different words follow the latter.  Both are numbers; pairs come in ascending order."""
        kept, followers = np.zeros(len(word)), np.zeros(len(word), np.int64)
        ends = np.append(np.searchsorted(before.astype(np.uint64) << np.uint64(32) | word, self.firsts[1:]), len(word))
        for uri, start, end in zip(self.files, np.append(0, ends), ends):
            end = min(end, int(np.searchsorted(before, UNKNOWN)))
            if start >= end:
                continue
            arrays = map_arrays(uri)
            contexts, which = np.unique(before[start:end], return_inverse=True)
            at = contexts.astype(np.int64) - int(arrays["first"][0])
            inside = np.clip(at, 0, int(arrays["first"][1]) - 1)
            pointers = EliasFano(arrays, "pointer")
            first, last = pointers[inside].astype(np.int64), pointers[inside + 1].astype(np.int64)
            last = np.where(inside == at, last, first)
            followers[start:end] = (last - first)[which]
            place = successor(arrays["word"].__getitem__, first[which], last[which], word[start:end])
            hit = np.flatnonzero(place < last[which])
            hit = hit[arrays["word"][place[hit]] == word[start:end][hit]]
            kept[start + hit] = arrays["chance_value"][arrays["chance"][place[hit]]]
        for context, total in self.spread.items():
            followers[slice(*np.searchsorted(before, np.array([context, context + 1], before.dtype)))] = total
        return kept, followers


def quantised(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """Each value as the number of one of 256 levels, which follow the values' distribution."""
    levels = np.unique(np.quantile(values, np.linspace(0, 1, 256))) if len(values) else np.zeros(1)
    middle = (levels[1:] + levels[:-1]) / 2
    return {name: np.searchsorted(middle, values).astype(np.uint8), f"{name}_value": levels}


def write_words(batches: Iterator[pa.RecordBatch], folder: str, range_pairs: int) -> Iterator[pa.RecordBatch]:
    """Write a range of words.  ``cuts`` tells where ranges of pairs end by the counts of the words
    before: a place in the file and the share of all second words that lie ahead of the cut."""
    held = list(batches)
    if not held:
        return
    word, count = (column.to_numpy() for column in pa.Table.from_batches(held).columns)
    uri = f"{folder}/words-{new_stamp()}"
    write_arrays(uri, {**EliasFano.encode(word, TOP, "hash"), "count": count})
    filled = np.cumsum(count) // range_pairs
    parts = np.diff(filled, prepend=0)
    cuts = [{"at": at, "share": k / int(parts[at])} for at in np.flatnonzero(parts).tolist() for k in range(int(parts[at]))]
    yield pa.RecordBatch.from_pylist([{"first": int(word[0]), "size": len(word), "uri": uri, "cuts": cuts}], pa.schema([
        ("first", pa.int64()), ("size", pa.int64()), ("uri", pa.string()),
        ("cuts", pa.list_(pa.struct([("at", pa.int64()), ("share", pa.float64())])))]))


def new_folder(texts: DataFrame) -> str:
    folder = f"{shared_folder(texts.sparkSession)}/jobscope-models/{new_stamp()}"
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"


def learn_words(texts: DataFrame) -> tuple[Words, np.ndarray]:
    """Count the words of the column ``text``.  Also gives the first pair of every range of pairs."""
    folder = new_folder(texts)
    counts = materialize(texts.select("text").mapInArrow(count_words, "word long, count long").groupBy("word").agg(
        F.sum("count").alias("count")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    if distinct >= UNKNOWN:
        raise OverflowError("more than 2**32 - 2 different words")
    ranges = counts.repartitionByRange("word").sortWithinPartitions("word")
    files = materialize(ranges.mapInArrow(
        lambda b: write_words(b, folder, RANGE_PAIRS), "first long, size long, uri string, cuts array<struct<at:long,share:double>>"),
        "word-files").orderBy("first").collect()
    bases = np.cumsum([0, *(f.size for f in files)]).tolist()
    firsts = [0, *((base + cut.at) << 32 | int(cut.share * distinct) for f, base in zip(files, bases) for cut in f.cuts)]
    return Words(tuple((f.first, base, f.uri) for f, base in zip(files, bases)), tokens, distinct), np.unique(np.array(firsts, np.uint64))


def number_words(docs: DataFrame, words: Words, text: str = "text", out: str = "ids") -> DataFrame:
    """``docs`` with the numbers of its words, packed in the column ``out``, instead of its text."""
    rest = [c for c in docs.columns if c not in (text, out)]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("rest"), F.col(f"`{text}`").alias("text"))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done: list[bytes] = []
            for tokens, sizes, hashes in token_chunks(texts_of(batch.column(1))):
                ids = words.find(hashes)[tokens]
                done += [by_byte(part, "<u4") for part in np.split(ids, np.cumsum(sizes)[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(done, pa.binary())], names=["rest", "ids"])

    kept = rows.schema["rest"].dataType.simpleString()
    return rows.mapInArrow(numbered, f"rest {kept}, ids binary").select("rest.*", F.col("ids").alias(out))


def id_chunks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The word numbers of some texts at a time, end to end, and the length of each text."""
    parts, total = [], 0
    for ids in column:
        parts.append(from_bytes(ids.as_py(), "<u4"))
        total += len(parts[-1])
        if total >= CHUNK_TOKENS:
            yield np.concatenate(parts), np.array([len(p) for p in parts])
            parts, total = [], 0
    if parts:
        yield np.concatenate(parts), np.array([len(p) for p in parts])


def send_pairs(batches: Iterator[pa.RecordBatch], firsts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The distinct word pairs of some texts at a time with their counts, by range."""
    for batch in batches:
        for ids, _ in id_chunks(batch.column(0)):
            # Every text ends with the end token, which is also what the next text's first word follows.
            pair, count = np.unique(np.roll(ids, 1).astype(np.uint64) << np.uint64(32) | ids, return_counts=True)
            cuts = np.append(np.searchsorted(pair, firsts), len(pair)).tolist()
            yield pa.RecordBatch.from_pylist([
                {"range": k, "pairs": by_byte(pair[start:end]), "counts": by_byte(count[start:end])}
                for k, (start, end) in enumerate(zip(cuts, cuts[1:])) if start < end])


def write_pairs(batches: Iterator[pa.RecordBatch], folder: str, words: Words) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each range and write its words and their followers."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for number, group in groupby(rows, key=lambda row: row["range"]):
        pairs, counts = zip(*[(from_bytes(row["pairs"]), from_bytes(row["counts"])) for row in group])
        pair, which = np.unique(np.concatenate(pairs), return_inverse=True)
        count = np.bincount(which, np.concatenate(counts))
        before, start, followers = np.unique((pair >> np.uint64(32)).astype(np.int64), return_index=True, return_counts=True)
        first, contexts = int(before[0]), int(before[-1] - before[0]) + 1
        pointer = np.zeros(contexts + 1, np.int64)
        pointer[before - first + 1] = followers
        kept = (count - DISCOUNT) / np.repeat(words.counts(before.astype(np.uint32)), followers)
        uri = f"{folder}/pairs-{new_stamp()}"
        write_arrays(uri, {**EliasFano.encode(np.cumsum(pointer), len(pair) + 1, "pointer"), "first": np.array([first, contexts]),
                           "word": pair.astype(np.uint32), **quantised(kept, "chance")})
        yield pa.RecordBatch.from_pylist([{"range": number, "uri": uri, "low": first, "low_size": int(followers[0]),
                                           "high": int(before[-1]), "high_size": int(followers[-1])}])


def learn_pairs(numbered: DataFrame, words: Words, firsts: np.ndarray, ids: str = "ids") -> Model:
    """Complete the model with the word pairs of the training texts, given as numbers."""
    folder = new_folder(numbered)
    sent = numbered.select(ids).mapInArrow(lambda b: send_pairs(b, firsts), "range long, pairs binary, counts binary")
    files = materialize(sent.repartition("range").sortWithinPartitions("range").mapInArrow(
        lambda b: write_pairs(b, folder, words), "range long, uri string, low long, low_size long, high long, high_size long"),
        "pair-files").orderBy("range").collect()
    cut = (firsts[firsts & np.uint64(UNKNOWN) > 0] >> np.uint64(32)).tolist()  # words whose followers are cut apart
    spread = dict.fromkeys(cut, 0)
    for f in files:
        for word, size in {f.low: f.low_size, f.high: f.high_size}.items():
            if word in spread:
                spread[word] += size
    return Model(words, firsts[[f.range for f in files]], tuple(f.uri for f in files), spread)


def train(texts: DataFrame) -> Model:
    """Learn a model from the column ``text``; its files go to the shared folder."""
    words, firsts = learn_words(texts)
    return learn_pairs(number_words(texts.select("text"), words), words, firsts)


def score_ids(ids: np.ndarray, sizes: np.ndarray, model: Model) -> np.ndarray:
    """Rows of (tokens, known tokens, score by words alone, score) for each text."""
    words, local = np.unique(ids, return_inverse=True)
    counts = model.words.counts(words)
    alone = model.words.chance(counts)
    pair, which = np.unique(np.roll(local, 1) << 32 | local, return_inverse=True)
    before, word = pair >> 32, pair & UNKNOWN
    kept, followers = model.find_pairs(words[before], words[word])
    left = np.where(counts[before] > 0, DISCOUNT * followers / np.maximum(counts[before], 1), 1.0)
    score = np.log10(kept + left * alone[word])
    starts = np.cumsum(sizes) - sizes
    return np.column_stack([sizes, np.add.reduceat((counts > 0)[local].astype(np.int64), starts),
                            np.add.reduceat(np.log10(alone)[local], starts), np.add.reduceat(score[which], starts)])


def score_numbered(numbered: DataFrame, model: Model, ids: str = "ids", out: str = "lm") -> DataFrame:
    """``numbered`` without its word numbers, plus a struct ``out`` with n_tokens, n_known, base_score
    (words taken alone) and score: log10 probabilities of the whole text."""
    rest = [c for c in numbered.columns if c not in (ids, out)]
    rows = numbered.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("rest"), F.col(f"`{ids}`").alias("ids"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = np.concatenate([score_ids(*chunk, model) for chunk in id_chunks(batch.column(1))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found[:, 0].astype(np.int64)), pa.array(found[:, 1].astype(np.int64)),
                 pa.array(found[:, 2]), pa.array(found[:, 3])], names=["rest", "n_tokens", "n_known", "base_score", "score"])

    kept = rows.schema["rest"].dataType.simpleString()
    done = rows.mapInArrow(scored, f"rest {kept}, n_tokens long, n_known long, base_score double, score double")
    return done.select("rest.*", F.struct("n_tokens", "n_known", "base_score", "score").alias(out))


def score(docs: DataFrame, model: Model, text: str = "text", out: str = "lm") -> DataFrame:
    """``docs`` without its text column, plus the struct ``out`` of ``score_numbered``."""
    return score_numbered(number_words(docs, model.words, text, "_ids"), model, "_ids", out)


def fold(doc_id: Column, folds: int = 10) -> Column:
    """The fold of a document, from its id alone; a missing id is in fold 0."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds
