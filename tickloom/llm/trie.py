"""Storage and lookup for one shard of an Elias-Fano n-gram trie (Pibiri and Venturini, SIGIR 2017)."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tickloom.llm.arrays import lengths_to_offsets, run_starts
from tickloom.llm.elias_fano import EliasFano, PackedInts


@dataclass(frozen=True)
class Level:
    """Trie nodes at one depth. The children of parent ``p`` span ``pointers[p]`` to ``pointers[p + 1]``.

    ``keys`` stores each node's word id offset by the last key before its sibling group. This combines the sorted
    word ids of all contexts into one increasing sequence, with small gaps for frequent words.
    """

    pointers: EliasFano
    keys: EliasFano
    values: PackedInts

    @classmethod
    def build(
        cls, pointers: np.ndarray, word_ids: np.ndarray, values: np.ndarray
    ) -> "Level":
        gaps = np.diff(word_ids, prepend=0)
        first_children = pointers[pointers < len(word_ids)]
        gaps[first_children] = word_ids[first_children] + 1
        return cls(
            EliasFano.encode(pointers),
            EliasFano.encode(lengths_to_offsets(gaps)),
            PackedInts.encode(values),
        )

    def find(
        self, parents: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the (parent, word id) pairs found in this level, and their child nodes."""
        targets = self.keys[self.pointers[parents]] + word_ids + 1
        successors = self.keys.successor(targets)
        hits = np.flatnonzero(successors <= self.pointers[parents + 1])
        hits = hits[self.keys[successors[hits]] == targets[hits]]
        return hits, successors[hits] - 1


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))
    return (
        fs.LocalFileSystem(use_mmap=True)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem
    ), path


def write_levels(levels: Sequence[Level], uri: str) -> None:
    """Write an uncompressed Arrow file with a row for each packed array."""
    arrays = [
        array
        for level in levels
        for array in (
            level.pointers.low,
            level.pointers.high,
            level.keys.low,
            level.keys.high,
            level.values,
        )
    ]
    table = pa.Table.from_pylist(
        [vars(array) | {"data": array.data.tobytes()} for array in arrays]
    )
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_output_stream(path) as file, pa.ipc.new_file(
        file, table.schema
    ) as writer:
        writer.write_table(table)


def open_levels(uri: str) -> list[Level]:
    """Memory-map a local shard, or read it into memory from remote storage such as S3."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        table = pa.ipc.open_file(file).read_all()
    arrays = [
        PackedInts(
            np.frombuffer(data.as_buffer(), np.uint8), width.as_py(), floor.as_py()
        )
        for data, width, floor in zip(table["data"], table["width"], table["floor"])
    ]
    return [
        Level(EliasFano(*parts[:2]), EliasFano(*parts[2:4]), parts[4])
        for parts in batched(arrays, 5)
    ]


def lookup_longest_prefixes(
    levels: Sequence[Level], paths: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each path's longest prefix in the trie, and the value of its last node.

    Adjacent paths share the traversal of their common prefix, so sorted input is fastest.
    """
    depths, values = np.zeros((2, len(paths[0])), np.int64)
    rows = np.arange(len(depths))
    parents = depths.copy()
    for level, word_ids in zip(levels, paths):
        word_ids = word_ids.take(rows)
        starts = run_starts(parents, word_ids)
        hits, nodes = level.find(parents.take(starts), word_ids.take(starts))
        run_lengths = np.diff(starts, append=len(rows))
        matched = np.zeros(len(starts), dtype=bool)
        matched[hits] = True
        rows = rows[np.repeat(matched, run_lengths)]
        run_lengths = run_lengths.take(hits)
        parents, values[rows] = np.repeat(nodes, run_lengths), np.repeat(
            level.values[nodes], run_lengths
        )
        depths[rows] += 1
    return depths, values
