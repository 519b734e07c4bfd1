"""Merge Burrows-Wheeler transforms of shards by refining their interleave.

A collection of byte strings is cut into shards.  Each shard keeps its suffixes in
order and, for every suffix, the symbol before it: its transform.  To merge shards, only
the interleave is looked for: which shard the next suffix of the common order comes
from.  It starts as one shard after the other; one round takes every shard's symbols in
the present interleave and sorts them stably, which gives the interleave by one symbol
more.  After ``ROUNDS`` rounds suffixes are in order by their first ``ROUNDS`` symbols,
no suffix having been compared with another, and runs that no round has split are the
repeated strings.

A symbol is ``SYMBOL`` bytes wide, so ``ROUNDS`` rounds settle ``SYMBOL * ROUNDS`` bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SYMBOL = 25
ROUNDS = 4
LENGTH = SYMBOL * ROUNDS
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def words_at(data: np.ndarray, shift: int, count: int) -> np.ndarray:
    """The eight bytes from each of ``count`` places on, ``shift`` bytes ahead, as numbers."""
    return np.ndarray(count, "<u8", data, offset=shift, strides=(1,))


def hash_24(data: np.ndarray, count: int) -> np.ndarray:
    """A 64-bit hash of the 24 bytes from each place on; ``data`` reaches 24 bytes further."""
    mixed = words_at(data, 0, count) * ODD[0]
    mixed ^= mixed >> np.uint64(29)
    mixed += words_at(data, 8, count)
    mixed *= ODD[1]
    mixed ^= mixed >> np.uint64(32)
    mixed += words_at(data, 16, count)
    mixed *= ODD[2]
    mixed ^= mixed >> np.uint64(31)
    return mixed


@dataclass
class Shard:
    """Suffix places in order, and the symbol before each (0: the string begins here)."""

    suffixes: np.ndarray
    before: np.ndarray
    empty: int  # suffixes too short for a symbol; they come first


def symbols_of(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Symbol numbers at every place of the strings laid end to end with one byte between
    them (0: less than a symbol is left), and where each string starts."""
    sizes = np.array([len(s) + 1 for s in strings], dtype=np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"\0".join(strings) + bytes(SYMBOL + 8), np.uint8)
    total = int(ends[-1])
    hashes = (hash_24(data, total) + data[24:24 + total]) * ODD[3]
    whole = np.arange(total) + SYMBOL < np.repeat(ends, sizes)
    codes = np.zeros(total, dtype=np.int64)
    codes[whole] = np.unique(hashes[whole], return_inverse=True)[1] + 1
    return codes, ends - sizes


def ahead(codes: np.ndarray, distance: int) -> np.ndarray:
    return np.append(codes[distance:], np.zeros(min(distance, len(codes)), dtype=np.int64))


def build(codes: np.ndarray, first: int) -> Shard:
    """The transform of the strings whose symbols are ``codes``; ``first`` is their place."""
    pairs = np.where(codes > 0, codes << 32 | ahead(codes, SYMBOL), 0)
    ranks = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
    second = np.where((codes > 0) & (ahead(codes, SYMBOL) > 0), ahead(ranks, 2 * SYMBOL), 0)
    order = np.argsort(ranks << 32 | second, kind="stable")
    previous = np.append(np.zeros(min(SYMBOL, len(codes)), dtype=np.int64), codes[:-SYMBOL])
    return Shard(order + first, previous[order], int((codes == 0).sum()))


def merge(shards: list[Shard]) -> tuple[np.ndarray, np.ndarray]:
    """All suffix places in common order, and a group number for each: suffixes of one group
    share their first ``LENGTH`` bytes."""
    source = np.repeat(np.arange(len(shards), dtype=np.int16), [len(s.suffixes) for s in shards])
    empty = np.repeat(np.arange(len(shards), dtype=np.int16), [s.empty for s in shards])
    group = np.zeros(len(source), dtype=np.int64)
    symbols = np.empty(len(source), dtype=np.int64)
    for _ in range(ROUNDS):
        for number, shard in enumerate(shards):
            symbols[source == number] = shard.before
        taken = np.flatnonzero(symbols)
        keys = np.sort(symbols[taken] << 32 | taken)
        came_from, symbol = keys & 0xFFFFFFFF, keys >> 32
        earlier = group[came_from]
        split = np.ones(len(keys), dtype=np.int64)
        split[1:] = (symbol[1:] != symbol[:-1]) | (earlier[1:] != earlier[:-1])
        source = np.concatenate([empty, source[came_from]])
        group = np.concatenate([np.arange(len(empty)), len(empty) - 1 + np.cumsum(split)])
    places = np.empty(len(source), dtype=np.int64)
    for number, shard in enumerate(shards):
        places[source == number] = shard.suffixes
    return places, group


def repeats(strings: list[bytes], shard_count: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeated strings of ``LENGTH`` bytes: (string number, offset, group) of every place where
    one stands, ordered by group."""
    codes, starts = symbols_of(strings)
    cuts = [starts[len(strings) * k // shard_count] for k in range(shard_count)] + [len(codes)]
    places, group = merge([build(codes[a:b], a) for a, b in zip(cuts, cuts[1:]) if a < b])
    alike = np.zeros(len(group), dtype=bool)
    alike[1:] = group[1:] == group[:-1]
    alike[:-1] |= alike[1:]
    places, group = places[alike], group[alike]
    number = np.searchsorted(starts, places, "right") - 1
    return number, places - starts[number], group
