"""Merge conversations that begin alike into one prefix trie, and measure what that saves.

A conversation is a path of turns; a turn is known by the digest of its role and text.
Equal conversations become one path with a list of its ends.  The trie then grows the way
a burst trie does: all paths start in one container under the root.  A container with more
than ``BURST_TURNS`` turns bursts: the turns that all its paths share become a chain of
trie nodes, and the next turn deals the paths into new containers.  Containers that are
small enough stay together in one task, where they are sorted and swept once, with only
the current path held open.  The sums of a burst container's parts make up its own.

Turns are ordered by ``turn`` (missing ones first), those with the same number by their
digest.  A missing role or text counts as empty; rows without a conversation id are left
out; repeated rows are further turns.  An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from jobscope.sources.store import materialize

BURST_TURNS = 1 << 18

#: Bytes of one turn in a path: the digest of its role and text, then the length of its text.
DIGEST, TURN = 16, 20
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_bytes long, ends_sha256 string, container binary")
NAMES = [field.split()[0] for field in NODE.split(", ")]


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(``conv_id``, ``path``): the turns of every conversation in order.  ``ids`` may name
    conversations that have no turns."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat_ws(":", F.octet_length(role), F.concat(role, text)).cast("binary")))
    size = F.unhex(F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select("conv_id", "turn", F.concat(digest, size).alias("record"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(b"").alias("record")))
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.expr("listagg(record) WITHIN GROUP (ORDER BY turn NULLS FIRST, record)").alias("path"))


def merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from rows ordered by path and conversation id."""
    path, first, count, ends, done = None, 0, 0, None, []

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*done), (pa.binary(), pa.int64(), pa.int64(), pa.string()))], names=["path", "conv_id", "n_convs", "ends"])

    for batch in batches:
        for conv_id, following in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if following != path:
                if count:
                    done.append((path, first, count, ends.hexdigest()))
                path, first, count, ends = following, conv_id, 0, hashlib.sha256()
            ends.update(b",%d" % conv_id if count else b"%d" % conv_id)
            count += 1
        if done:
            yield rows()
            done.clear()
    if count:
        done.append((path, first, count, ends.hexdigest()))
        yield rows()


def shared_turns(one: bytes, other: bytes) -> int:
    """How many turns two paths have in common from the start."""
    low, high = 0, min(len(one), len(other)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if one[:middle * TURN] == other[:middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


@F.udf(IntegerType(), useArrow=True)
def shared(one: bytes, other: bytes) -> int:
    return shared_turns(one, other)


def text_bytes(path: bytes, depth: int) -> int:
    """The length of the text of a path's turn number ``depth``, from 1; 0 for the root."""
    return int.from_bytes(path[depth * TURN - 4:depth * TURN], "big") if depth else 0


class OpenNode:
    """A node whose members are still coming in."""

    __slots__ = ("conv_id", "n_convs", "n_leaves", "saved", "ends", "children")

    def __init__(self):
        self.conv_id, self.n_convs, self.n_leaves, self.saved, self.ends, self.children = None, 0, 0, 0, NO_ENDS, []

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of whole containers, from their paths in order.

    A node is complete when a path leaves it; its row waits for its parent's smallest member."""
    nodes: list[OpenNode] = []
    path, top, parent, container, done = b"", 0, None, None, []

    def close(depth: int) -> None:
        """Complete all open nodes deeper than ``depth``."""
        while nodes and top + len(nodes) - 1 > depth:
            node, at = nodes.pop(), top + len(nodes)
            node.saved += (node.n_convs - 1) * text_bytes(path, at)
            row = [node.conv_id, at, None, node.n_convs, len(node.children), node.n_leaves or 1, node.saved, node.ends, None]
            for child in node.children:
                child[2] = node.conv_id
            done.extend(node.children)
            if nodes:
                above = nodes[-1]
                above.add(node.conv_id, node.n_convs)
                above.n_leaves += row[5]
                above.saved += node.saved
                above.children.append(row)
            else:
                row[2], row[8] = parent, container
                done.append(row)

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.string() if n == "ends_sha256" else pa.binary() if n == "container" else pa.int64())
             for n, c in zip(NAMES, zip(*done))], names=NAMES)

    for batch in batches:
        for following, conv_id, n_convs, ends, start, parent_id, above in zip(*(c.to_pylist() for c in batch.columns)):
            common = shared_turns(path, following)
            close(common if common >= start else -1)
            path, top, parent, container = following, start, parent_id, above
            nodes.extend(OpenNode() for _ in range(len(path) // TURN - top + 1 - len(nodes)))
            nodes[-1].add(conv_id, n_convs)
            nodes[-1].ends = ends
        if done:
            yield rows()
            done.clear()
    close(-1)
    if done:
        yield rows()


def chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that burst containers leave behind: the turns that all their paths share."""
    for batch in batches:
        done = []
        for burst in batch.to_pylist():
            depth, saved = burst["stop"], burst["saved"] or 0
            children, ends = burst["parts"] or 0, burst["ends"] if len(burst["path"]) == depth * TURN else NO_ENDS
            while depth >= burst["start"]:
                top = depth == burst["start"]
                saved += (burst["n_convs"] - 1) * text_bytes(burst["path"], depth)
                done.append((burst["conv_id"], depth, burst["parent_conv_id"] if top else burst["conv_id"], burst["n_convs"],
                             children, burst["n_leaves"] or 1, saved, ends, burst["above"] if top else None))
                depth, children, ends = depth - 1, 1, NO_ENDS
        if done:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.string() if n == "ends_sha256" else pa.binary() if n == "container" else pa.int64())
                 for n, c in zip(NAMES, zip(*done))], names=NAMES)


def trie_nodes(turns: DataFrame, ids: DataFrame | None = None, burst_turns: int = BURST_TURNS) -> DataFrame:
    """One row per node of the prefix trie over the conversations in ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``; other columns are ignored) and ``ids``.

    ``conv_id`` is the node's smallest member, ``depth`` its number of turns; ``n_leaves`` and
    ``saved_bytes`` (text that members after the first need not repeat) are sums over the
    node's subtree; ``ends_sha256`` is a checksum of the ids of conversations that end here."""
    paths = conversation_paths(turns, ids).repartition("path").sortWithinPartitions("path", "conv_id")
    paths = materialize(paths.select("conv_id", "path").mapInArrow(
        merge_equal, "path binary, conv_id long, n_convs long, ends string"), "conversation-paths")
    none = F.lit(None)
    waiting = paths.select("*", F.lit(0).alias("start"), none.cast("long").alias("parent_conv_id"), none.cast("binary").alias("above"))
    small, bursts = [], []
    while True:
        # The first turns name a container; the root's has none and always bursts.
        waiting = waiting.withColumn("container", F.unhex(F.md5(F.substring("path", F.lit(1), F.col("start") * TURN))))
        sizes = waiting.groupBy("container", "start", "parent_conv_id", "above").agg(
            F.sum(F.octet_length("path") / TURN - F.col("start") + 1).alias("turns"), F.sum("n_convs").alias("n_convs"),
            F.min("conv_id").alias("conv_id"), F.min(F.struct("path", "ends")).alias("least"), F.max("path").alias("greatest"))
        burst = materialize(sizes.where(F.col("turns") > (burst_turns if bursts else 0)).select(
            "container", "start", "parent_conv_id", "above", "n_convs", "conv_id", "least.*",
            shared("least.path", "greatest").alias("stop")), "burst-containers")
        if burst.isEmpty():
            small.append(waiting)
            break
        if bursts:
            small.append(waiting.join(burst, "container", "left_anti"))
        bursts.append(burst)
        parts = burst.select("container", "stop", F.col("conv_id").alias("parent"))
        waiting = waiting.join(parts, "container").where(F.octet_length("path") > F.col("stop") * TURN).select(
            *paths.columns, (F.col("stop") + 1).alias("start"), F.col("parent").alias("parent_conv_id"), F.col("container").alias("above"))
    kept = reduce(DataFrame.unionByName, small).repartition("container").sortWithinPartitions("path").select(
        "path", "conv_id", "n_convs", "ends", "start", "parent_conv_id", "above")
    nodes = [materialize(kept.mapInArrow(sweep, NODE), "trie-nodes")]
    for burst in reversed(bursts):
        tops = reduce(DataFrame.unionByName, nodes).where("container IS NOT NULL")
        sums = tops.groupBy("container").agg(F.count("*").alias("parts"), F.sum("n_leaves").alias("n_leaves"),
                                             F.sum("saved_bytes").alias("saved"))
        nodes.append(materialize(burst.join(sums, "container", "left").mapInArrow(chains, NODE), "trie-chains"))
    return reduce(DataFrame.unionByName, nodes).drop("container")
