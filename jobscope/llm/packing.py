"""Pack tokenised documents into training sequences of several context lengths.

Documents are tokenised whole, closed by an end token, and cut into full windows of the
longest context plus a rest.  A rest is routed to the smallest context that holds it and
opens a window there; the gap it leaves is filled from shorter documents, longest first,
and at last by cutting one of them.  Windows are therefore full at every context length
and hold no padding.  Windows of one context are dealt into step groups of equally many
tokens, so that training steps cost the same; only the last group of a context in each
input split may hold fewer.

Each task packs the documents of its own input split: nothing is shuffled, no key can be
hot, and a task holds about ``CHUNK_TOKENS`` tokens plus one document at a time.  What is
left at the end of a split is cut into windows of ever smaller powers of two.

A missing text counts as empty and is packed as its end token alone; repeated rows are
packed once each; an empty table gives no pieces.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CONTEXTS = (2048, 1024, 512, 256)
END_TOKEN = 1
STEP_TOKENS = 1 << 17
CHUNK_TOKENS = 1 << 21
CACHED_WORDS = 1 << 19

#: Letters and signs for which splitting a word below equals the tokenizer's own rules.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


def byte_letters() -> dict[int, int]:
    """The printable letter that stands for each byte in byte-level vocabularies: itself
    where it is printable, else the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class WordIds(dict):
    """Token ids of words (as little-endian 32-bit numbers), found once per word.

    The vocabulary never merges over white space, so a text's ids are those of its words.
    Plain words go straight to the merge table; all others through the whole tokenizer."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = byte_letters()
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if PLAIN.fullmatch(word) and "<|" not in word:
            ids = b"".join([self.pieces.get(p) or self.piece(p) for p in PIECES.findall(word.lower())])
        else:
            ids = pack_ids(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(self) < CACHED_WORDS:  # frequent words come early and stay
            self[word] = ids
        return ids

    def piece(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(self.letters)
        ids = pack_ids([t.id for t in self.tokenizer.model.tokenize(letters)])
        if len(self.pieces) < CACHED_WORDS:
            self.pieces[piece] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def pack_ids(ids: list[int]) -> bytes:
    return b"".join([i.to_bytes(4, "little") for i in ids])


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One cache per Python worker, kept for all its tasks."""
    return WordIds(path)


class Rests:
    """Document rests ordered by length, to be taken longest-that-fits first."""

    def __init__(self, rests: list[tuple[int, int, int]]):
        self.items = sorted(rests)  # (length, document, start)

    def take(self, at_most: int) -> tuple[int, int, int] | None:
        place = bisect_right(self.items, (at_most, float("inf"), 0))
        return self.items.pop(place - 1) if place else None

    def cut(self, length: int) -> tuple[int, int, int] | None:
        """The first ``length`` tokens of the shortest rest that is longer."""
        place = bisect_left(self.items, (length + 1, -1, 0))
        if place == len(self.items):
            return None
        whole, doc, start = self.items.pop(place)
        self.items.insert(bisect_left(self.items, (whole - length, doc, start + length)),
                          (whole - length, doc, start + length))
        return length, doc, start


def pack_windows(rests: list[tuple[int, int, int]], contexts: tuple[int, ...] = CONTEXTS,
                 last: bool = True) -> tuple[list[tuple[int, list]], list[tuple[int, int, int]]]:
    """Full windows as (context, pieces), and the rests left for the next chunk.

    Rests are (length, document, start) and at most the longest context.  With ``last``
    nothing is left: the final tokens go to windows of smaller powers of two."""
    pool, windows = Rests(rests), []
    left = sum(length for length, _, _ in rests)
    while left:
        longest = pool.items[-1][0]
        context = min((c for c in contexts if c >= longest), default=contexts[0])
        if context > left:
            if not last:
                break
            context = 1 << (left.bit_length() - 1)
        pieces, gap = [], context
        while gap:
            piece = pool.take(gap) or pool.cut(gap)
            pieces.append(piece)
            gap -= piece[0]
        windows.append((context, pieces))
        left -= context
    return windows, pool.items


def pack_split(batches: Iterator[pa.RecordBatch], tokenizer: str,
               contexts: tuple[int, ...] = CONTEXTS) -> Iterator[pa.RecordBatch]:
    """Tokenise and pack the documents of one input split."""
    ids_of, split = word_ids(tokenizer), TaskContext.get().partitionId() << 36
    end, window = pack_ids([END_TOKEN]), contexts[0]
    docs: dict[int, tuple] = {}  # documents that still have tokens to place
    rests: list[tuple[int, int, int]] = []
    numbers, groups = iter(range(1 << 36)), iter(range(1 << 36))
    steps: dict[int, tuple[int, int]] = {}  # by context: the step group being filled and its tokens

    def pieces_of(windows: list[tuple[int, list]]) -> Iterator[pa.RecordBatch]:
        rows = []
        for context, pieces in windows:
            sequence, offset = split + next(numbers), 0
            group, tokens = steps.get(context, (0, STEP_TOKENS))
            if tokens + context > STEP_TOKENS:
                group, tokens = split + next(groups), 0
            steps[context] = group, tokens + context
            for length, doc, start in pieces:
                doc_id, ids = docs[doc]
                rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4,
                             sequence, offset, context, group))
                offset += length
            if len(rows) >= 2000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    held, number = 0, 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = ids_of.of_text(text.as_py() or "") + end
            docs[number], size = (doc_id, ids), len(ids) // 4
            full = size - size % window
            yield from pieces_of([(window, [(window, number, at)]) for at in range(0, full, window)])
            if size > full:
                rests.append((size - full, number, full))
                held += size
            else:
                del docs[number]
            number += 1
            if held >= CHUNK_TOKENS:
                windows, rests = pack_windows(rests, contexts, last=False)
                yield from pieces_of(windows)
                docs = {doc: docs[doc] for _, doc, _ in rests}
                held = sum(len(ids) // 4 for _, ids in docs.values())
    yield from pieces_of(pack_windows(rests, contexts)[0])


COLUMNS = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(),
           "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(),
           "context": pa.int32(), "step_group": pa.int64()}


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), COLUMNS.values())],
                                      names=list(COLUMNS))


def pack(docs: DataFrame, tokenizer: str | None = None, doc_id: str = "doc_id", text: str = "text",
         contexts: tuple[int, ...] = CONTEXTS) -> DataFrame:
    """The pieces of packed training sequences.

    One row per piece: the document's id, the piece's ``start``, ``length`` and ``ids``
    (little-endian 32-bit token ids) in it, ``doc_tokens`` (end token included), and its
    place: ``sequence_id``, ``offset``, the sequence's ``context`` length and
    ``step_group``.  ``tokenizer`` is a tokenizer file whose vocabulary keeps to word
    borders, by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    schema = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
              "offset long, context int, step_group long")
    return rows.mapInArrow(lambda batches: pack_split(batches, path, contexts), schema)
