"""Near-duplicate texts by SimHash fingerprints joined on shared blocks.

A text's fingerprint has a bit set where more than half of its word shingles' 64-bit
hashes have it set, so small edits flip few bits.  Texts are linked when their
fingerprints differ in at most ``MAX_BITS`` bits, and a component holds every text that
can be reached over links.

Equal fingerprints are merged before anything is compared.  The 64 bits are cut into
``BLOCKS`` blocks: two fingerprints that differ in at most ``MAX_BITS`` bits agree on at
least ``BLOCKS - MAX_BITS`` whole blocks, so they meet under the key of those blocks.
Under a key the exact distance decides, and only a spanning set of links leaves the
task: never all pairs of a group of copies.

Texts are read whole.  A missing text counts as empty and has fingerprint zero; texts
with fewer words than a shingle hash their whole word sequence.  Repeated rows share a
fingerprint.  Rows without an id are linked like others but cannot name a component
unless all its rows lack one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from jobscope.llm.quality_rules import free_name
from jobscope.operators.graph import connected_components
from jobscope.sources.store import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
BLOCKS = 7
SEED = 42
BATCH = 1 << 16


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit number."""
    words = (text or "").encode().lower().split()  # bytes: only ASCII letters and white space
    if not words:
        return 0
    count = max(len(words) - shingle_words + 1, 1)
    shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)])) if count > 1 else iter([b" ".join(words)])
    set_bits = np.zeros(64)
    digest = xxhash.xxh64_digest
    while block := b"".join([digest(s, SEED) for s in islice(shingles, BATCH)]):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64).astype(np.float32)
        set_bits += np.ones(len(bits), np.float32) @ bits
    return int(np.packbits(set_bits * 2 > count).view(">i8")[0])


@pandas_udf(LongType())
def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([fingerprint_of(t) for t in batch], dtype="int64")


def block_masks(blocks: int = BLOCKS, max_bits: int = MAX_BITS) -> list[int]:
    """Bit masks of every choice of ``blocks - max_bits`` blocks, as signed numbers."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    each = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(each, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(group: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what pairs within ``max_bits`` connect, at most one per member.

    Each member in turn takes all members in reach that nothing has taken before, so a
    dense group is done after a few steps."""
    waiting = group
    while len(waiting) > 1:
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            here = frontier.pop()
            near = np.bitwise_count(waiting ^ here) <= max_bits
            if near.any():
                taken = waiting[near]
                yield np.full(len(taken), here), taken
                frontier.extend(taken)
                waiting = waiting[~near]


def links_under_keys(batches: Iterator[pd.DataFrame], max_bits: int = MAX_BITS) -> Iterator[pd.DataFrame]:
    """Links among fingerprints of equal key; the rows arrive ordered by key."""
    def linked(keys: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(keys)]
        several = ends - starts > 1
        found = [link for a, b in zip(starts[several], ends[several])
                 for link in spanning_links(prints[a:b], max_bits)]
        src, dst = (np.concatenate([x[i] for x in found]) if found else np.empty(0, "<u8") for i in (0, 1))
        return pd.DataFrame({"src": src.view("<i8"), "dst": dst.view("<i8")})

    keys, prints = np.empty(0, "<i8"), np.empty(0, "<u8")
    for batch in batches:
        keys = np.concatenate([keys, batch["key"].to_numpy()])
        prints = np.concatenate([prints, batch["print"].to_numpy().view("<u8")])
        if len(keys):
            last = np.searchsorted(keys, keys[-1])  # the last key may go on in the next batch
            yield linked(keys[:last], prints[:last])
            keys, prints = keys[last:], prints[last:]
    yield linked(keys, prints)


def similar_prints(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """(``src``, ``dst``) links that connect all fingerprints (column ``print``, distinct)
    within ``max_bits`` bits of each other."""
    keys = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask)))
                               for i, mask in enumerate(block_masks(blocks, max_bits))]))
    dealt = prints.select(keys.alias("key"), "print").repartition("key").sortWithinPartitions("key")
    return dealt.mapInPandas(lambda batches: links_under_keys(batches, max_bits), "src long, dst long")


def with_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``text_hash``, ``print`` (the fingerprint as a
    number) and ``component_id``, the smallest id of all texts reachable over links."""
    prints = materialize(docs.select(F.col(f"`{doc_id}`").alias("doc_id"),
                                     F.xxhash64(f"`{text}`").alias("text_hash"),
                                     fingerprints(F.col(f"`{text}`")).alias("print")), "simhash")
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    components = connected_components(classes.select(F.col("print").alias("id")),
                                      similar_prints(classes.select("print")))
    labels = classes.join(components, classes["print"] == components["id"])
    roots = labels.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(labels.join(roots, "component").select("print", "component_id"), "print")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component the row with the
    smallest id stays, one of them if that row is repeated.  Columns stay as they are."""
    found = with_components(docs, doc_id, text)
    keepers = found.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("print")).alias("_p")).agg(
        F.min(F.when(F.col("doc_id").eqNullSafe(F.col("component_id")), F.struct("text_hash"))).alias("k"))
    keepers = keepers.select(F.col("component_id").alias("_keep_id"), F.col("k.text_hash").alias("_keep_hash"))
    row_id, row_hash, copy = (free_name(docs, name) for name in ("_row_id", "_row_hash", "_copy"))
    marked = docs.withColumns({row_id: F.col(f"`{doc_id}`"), row_hash: F.xxhash64(f"`{text}`")})
    kept = marked.join(keepers, marked[row_id].eqNullSafe(keepers["_keep_id"])
                       & (marked[row_hash] == keepers["_keep_hash"]), "left_semi")
    once = Window.partitionBy(row_id, row_hash).orderBy(row_id)
    return kept.withColumn(copy, F.row_number().over(once)).where(F.col(copy) == 1).select(
        *[F.col(f"`{c}`") for c in docs.columns])
