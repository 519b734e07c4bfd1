"""Find benchmark passages in documents, with small edits allowed.

A passage of ``m`` bytes that stands in a document with at most ``e`` edits shares at
least ``m - q + 1 - q * e`` of its q-grams with it, and all of them lie within ``e``
diagonals (place in the document less place in the passage) of each other.  Shared
q-grams are therefore counted in overlapping bands of diagonals; only bands that reach
the bound are aligned, and the alignment, banded as well, decides.

Items are looked for as a whole, and items of one and a half windows or more also in
windows of ``WINDOW`` bytes, each under the same edit bound, so part quotes are found too;
windows that follow each other in a document make up one match.  Items beyond ``WHOLE``
bytes are found by their windows alone, so an item may be of any length.

ASCII letters compare without case and any ASCII white space equals a space.  Documents
are read whole, in overlapping slices when they are long; missing texts count as empty.
Passages shorter than ``MIN_PASSAGE`` bytes say too little to prove a leak and are
skipped.  The passages are the stated query set: they go to the tasks in blocks of at
most ``BLOCK_BYTES``, each block against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
EDIT_SHARE = 0.05
MIN_PASSAGE = 32
WINDOW = 100
WHOLE = 1000
BLOCK_BYTES = 1 << 22
SLICE_BYTES = 1 << 20
TABLE_BITS = 22
SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def plain_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower().translate(SPACES)


def grams_of(data: np.ndarray) -> np.ndarray:
    """All q-grams of a byte string, each packed into one 64-bit number."""
    return np.ndarray(max(len(data) - Q + 1, 0), "<u8", data, strides=(1,)).copy()


def slots(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


def passages_of(data: bytes) -> Iterator[tuple[bool, bytes]]:
    """The parts of an item that are looked for, and whether each is the whole item."""
    if len(data) <= WHOLE:
        yield True, data
    if len(data) >= WINDOW * 3 // 2:
        last = len(data) - WINDOW
        for start in [*range(0, last, WINDOW // 2), last]:
            yield False, data[start:start + WINDOW]


class Passages:
    """The q-gram index of a block of passages."""

    def __init__(self, items: list[tuple[int, str]]):
        rows = [(item, plain_bytes(text).strip()) for item, text in items]
        rows = [(item, *part) for item, data in rows if len(data) >= MIN_PASSAGE for part in passages_of(data)]
        self.ids = [item for item, _, _ in rows]
        self.whole = [whole for _, whole, _ in rows]
        self.data = [np.frombuffer(data, np.uint8) for _, _, data in rows]
        sizes = np.array([len(d) for d in self.data], dtype=np.int64)
        self.edits = (sizes * EDIT_SHARE).astype(np.int64)
        self.needed = sizes - Q + 1 - Q * self.edits
        self.band = self.edits + 1
        self.longest = int(max(sizes + 4 * self.band, default=0))
        grams = [grams_of(d) for d in self.data]
        every = np.concatenate(grams) if grams else np.empty(0, "<u8")
        order = np.argsort(every, kind="stable")
        self.grams = every[order]
        self.item = np.repeat(np.arange(len(rows)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams] or [np.empty(0, np.int64)])[order]
        self.table = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.table[slots(self.grams)] = True

    def candidates(self, text: np.ndarray) -> Iterator[tuple[int, int]]:
        """(passage, first diagonal) of every band with enough shared q-grams."""
        grams = grams_of(text)
        at = np.flatnonzero(self.table[slots(grams)])
        first, last = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        counts = last - first
        total = int(counts.sum())
        posting = np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)
        item = self.item[posting]
        band = (np.repeat(at, counts) - self.place[posting] + self.longest) // self.band[item] + 1
        keys = (item << 32) | band
        # A band spans two steps of diagonals and shares one with each neighbour.
        values, shared = np.unique(np.concatenate([keys, keys - 1]), return_counts=True)
        enough = shared >= self.needed[values >> 32] if len(values) else np.empty(0, bool)
        for key in values[enough].tolist():
            yield key >> 32, ((key & 0xFFFFFFFF) - 1) * int(self.band[key >> 32]) - self.longest

    def align(self, item: int, text: np.ndarray, diagonal: int) -> tuple[int, int, int] | None:
        """(start, end, edits) of the passage in the band, or None beyond its edit budget.

        Each cell holds edits * 2**32 + the diagonal where its alignment began."""
        band, passage = int(self.band[item]), self.data[item]
        width, one = 4 * band, np.int64(1 << 32)
        low = diagonal - band
        span = np.zeros(len(passage) + width, np.uint8)
        a, b = max(low, 0), min(low + len(span), len(text))
        span[a - low:b - low] = text[a:b]
        steps = np.arange(width) * one
        cell = np.arange(width)
        for i, letter in enumerate(passage):
            skipped = np.append(cell[1:], 1 << 60) + one  # a passage byte that the text lacks
            cell = np.minimum(cell + (span[i:i + width] != letter) * one, skipped)
            cell = np.minimum.accumulate(cell - steps) + steps  # extra bytes in the text
        end = int(np.argmin(cell))
        edits, begin = divmod(int(cell[end]), 1 << 32)
        if edits > self.edits[item]:
            return None
        return low + begin, low + end + len(passage), edits

    def find(self, text: np.ndarray) -> set[tuple[int, int, int, int]]:
        found = set()
        for item, diagonal in set(self.candidates(text)):
            if match := self.align(item, text, diagonal):
                found.add((item, *match))
        return found


def slices(texts: Iterator[bytes], overlap: int) -> Iterator[tuple[np.ndarray, list[int], list[int], list[int], int]]:
    """Texts joined into slices of about ``SLICE_BYTES``: (bytes, starts, text numbers, text
    lengths, offset of the slice in its text).  Long texts come in several slices that share
    ``overlap`` bytes."""
    parts, starts, numbers, lengths, size = [], [], [], [], 0
    for number, data in enumerate(texts):
        if len(data) > SLICE_BYTES:
            for at in range(0, len(data), SLICE_BYTES - overlap):
                yield np.frombuffer(data[at:at + SLICE_BYTES], np.uint8), [0], [number], [len(data)], at
            continue
        starts.append(size)
        numbers.append(number)
        lengths.append(len(data))
        parts += [data, b"\0" * overlap]
        size += len(data) + overlap
        if size >= SLICE_BYTES:
            yield np.frombuffer(b"".join(parts), np.uint8), starts, numbers, lengths, 0
            parts, starts, numbers, lengths, size = [], [], [], [], 0
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), starts, numbers, lengths, 0


def joined(matches: list[tuple[int, int, int, bool]]) -> Iterator[tuple[int, int, int]]:
    """(start, end, edits) of the matches of one item in one text, given with whether each is the
    whole item.  Windows inside a whole match are left out, others that touch are joined; edits
    where two windows overlap count once."""
    whole = sorted({match[:3] for match in matches if match[3]})
    yield from whole
    start = end = edits = counted = 0
    for first, last, changed in sorted({match[:3] for match in matches if not match[3]}):
        if any(first < after and last > before for before, after, _ in whole):
            continue
        if end and first > end:
            yield start, end, edits
            end = 0
        if not end:
            start, edits, counted = first, 0, 0
        if first >= counted:
            edits, counted = edits + changed, last
        end = max(end, last)
    if end:
        yield start, end, edits


def leaks_in(texts: list[str | None], passages: Passages) -> list[tuple[int, int, int, int, int]]:
    """(text number, passage id, start, end, edits) of every passage found in the texts.

    A passage that lacks its first or last bytes may be aligned with some of the padding
    around its text, so its middle tells which text it is in."""
    found: dict[tuple[int, int], list] = {}
    for data, starts, numbers, lengths, offset in slices(map(plain_bytes, texts), passages.longest):
        for item, begin, end, edits in passages.find(data):
            k = int(np.searchsorted(starts, (begin + end) // 2, "right")) - 1
            shift = offset - starts[k]
            found.setdefault((numbers[k], passages.ids[item]), []).append(
                (max(begin + shift, 0), min(end + shift, lengths[k]), edits, passages.whole[item]))
    return sorted((*place, *match) for place, matches in found.items() for match in joined(matches))


def passage_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The passages in blocks of about ``BLOCK_BYTES``, each small enough for every task."""
    items = benchmark.select(F.col(f"`{item_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text")).where(
        F.octet_length(F.col(f"`{text}`")) >= MIN_PASSAGE)
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct()
        yield [(r.id, r.text) for r in part.collect()]


def leaked_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per passage found in a document: ``doc_id``, ``item_id``, its first and past-last
    byte (``start``, ``end``) in the document's UTF-8 text and the number of ``edits``."""
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    names = ["doc_id", "item_id", "start", "end", "edits"]

    def against(items: list[tuple[int, str]]) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(items)
            for batch in batches:
                leaks = leaks_in(batch.column(1).to_pylist(), passages)
                columns = list(zip(*leaks)) or [[]] * 5
                ids = batch.column(0).take(pa.array(columns[0], pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in columns[1:])], names=names)

        return rows.mapInArrow(found, ", ".join(f"`{n}` long" for n in names))

    return reduce(DataFrame.unionByName, map(against, passage_blocks(benchmark, item_id, item_text)))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    place = docs.columns.index(text)

    def without(rows: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(items)
            for batch in batches:
                kept = np.ones(batch.num_rows, dtype=bool)
                kept[[leak[0] for leak in leaks_in(batch.column(place).to_pylist(), passages)]] = False
                yield batch.filter(pa.array(kept))

        return rows.mapInArrow(clean, docs.schema)

    return reduce(without, passage_blocks(benchmark, item_id, item_text), docs)
