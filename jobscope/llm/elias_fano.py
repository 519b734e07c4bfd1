"""Compact monotone sequences (Elias-Fano) in memory-mapped files.

A value's lower bytes are stored as they are; its upper part is written in unary, which
costs about two bits per value.  Arrays are looked up where they lie in the file, so a
reader holds only the pages that it touches.
"""

from __future__ import annotations

import json
import os
import tempfile
from functools import lru_cache

import numpy as np
import pyarrow.fs as pafs


def select(bits: np.ndarray, before: np.ndarray, which: np.ndarray, value: int) -> np.ndarray:
    """Where the ``which``-th bit of ``value`` stands; ``before`` counts ones ahead of each word."""
    counts = before if value else np.arange(len(before), dtype=np.int64) * 64 - before
    word = np.searchsorted(counts, which, "right") - 1
    inside = np.unpackbits(bits.reshape(-1, 8)[word], axis=1, bitorder="little") == value
    rank = np.cumsum(inside, axis=1, dtype=np.int16)
    return word * 64 + np.argmax(rank > (which - counts[word])[:, None], axis=1)


class EliasFano:
    """A non-decreasing sequence of numbers below ``limit``."""

    def __init__(self, arrays: dict[str, np.ndarray], name: str):
        self.low, self.bits, self.before = (arrays[f"{name}.{part}"] for part in ("low", "bits", "before"))
        self.size, self.shift = (int(x) for x in arrays[f"{name}.shape"])

    @staticmethod
    def encode(values: np.ndarray, limit: int, name: str) -> dict[str, np.ndarray]:
        values = values.astype("<u8")
        size = len(values)
        low_bytes = min(-(-max((limit // max(size, 1)).bit_length(), 0) // 8), 7)
        high = (values >> np.uint64(8 * low_bytes)).astype(np.int64)
        bits = np.zeros((size + (limit >> (8 * low_bytes)) + 1) // 64 * 64 + 128, dtype=np.uint8)
        bits[high + np.arange(size)] = 1
        ones = bits.reshape(-1, 64).sum(axis=1, dtype=np.int64)
        return {f"{name}.low": np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :low_bytes]),
                f"{name}.bits": np.packbits(bits, bitorder="little"),
                f"{name}.before": np.cumsum(ones) - ones,
                f"{name}.shape": np.array([size, 8 * low_bytes])}

    def lows(self, at: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(at), 8), np.uint8)
        wide[:, :self.low.shape[1]] = self.low[at]
        return wide.view("<u8")[:, 0]

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        high = select(self.bits, self.before, at, 1) - at
        return (high.astype("<u8") << np.uint64(self.shift)) | self.lows(at)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1.  Values share an upper part with few others."""
        high = (values >> np.uint64(self.shift)).astype(np.int64)
        first = np.where(high > 0, select(self.bits, self.before, np.maximum(high - 1, 0), 0) + 1 - high, 0)
        last = select(self.bits, self.before, high, 0) - high
        wanted = values & np.uint64((1 << self.shift) - 1)
        at = successor(self.lows, first, last, wanted)
        hit = at < last
        hit[hit] = self.lows(at[hit]) == wanted[hit]
        return np.where(hit, at, -1)


def successor(read, first: np.ndarray, last: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The first place in each range ``first:last`` whose value is at least the wanted one."""
    first, last = first.copy(), last.copy()
    while (open_ := np.flatnonzero(first < last)).size:
        middle = (first[open_] + last[open_]) // 2
        less = read(middle) < wanted[open_]
        first[open_[less]] = middle[less] + 1
        last[open_[~less]] = middle[~less]
    return first


def write_arrays(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """Write named arrays to one file: a line that describes them, then their bytes."""
    files, path = pafs.FileSystem.from_uri(uri)
    places, at = {}, 0
    for name, array in arrays.items():
        places[name] = (array.dtype.str, array.shape, at)
        at += -(-array.nbytes // 64) * 64
    head = json.dumps(places).encode()
    head += b" " * (-(len(head) + 1) % 64) + b"\n"
    files.create_dir(os.path.dirname(path), recursive=True)
    with files.open_output_stream(path, compression=None) as out:
        out.write(head)
        for array in arrays.values():
            out.write(array.tobytes() + bytes(-array.nbytes % 64))


def open_arrays(uri: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory.  A file in a remote store is copied to an
    unnamed local one first, which is gone when the process ends."""
    files, path = pafs.FileSystem.from_uri(uri)
    if isinstance(files, pafs.LocalFileSystem):
        source = open(path, "rb")
    else:
        source = tempfile.TemporaryFile()
        with files.open_input_stream(path, compression=None) as stream:
            while chunk := stream.read(1 << 22):
                source.write(chunk)
        source.seek(0)
    with source:
        head = source.readline()
        places = json.loads(head)
        return {name: np.memmap(source, dtype, "r", len(head) + at, tuple(shape)) if np.prod(shape) else np.zeros(shape, dtype)
                for name, (dtype, shape, at) in places.items()}


@lru_cache(maxsize=4096)
def map_arrays(uri: str) -> dict[str, np.ndarray]:
    """The arrays of a file that is read again and again: they stay mapped."""
    return open_arrays(uri)
