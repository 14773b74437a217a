"""A word-level suffix tree, partitioned by variable-length prefixes into subtrees that fit in task memory.

A suffix is stored as ``after``, the words from its start onward, and ``before``, the preceding words in reverse
order. Each word has a trailing space. The suffix represents every window contained in those words. A subtree
is stored as its sorted leaves and their longest common prefix (LCP) array; an internal node at depth ``d`` is
a run of leaves that share their first ``d`` words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    posexplode,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
)

from tickloom.llm.arrays import lengths_to_offsets, ragged_indices
from tickloom.llm.documents import bind, words_of
from tickloom.llm.scratch import ScratchSpace
from tickloom.llm.words import split_words
from tickloom.operators.groups import map_sorted_groups

# Subtrees with this many leaves or fewer are not worth splitting.
_SMALL_SUBTREE_LEAVES = 200

_MAX_BROADCAST_PREFIXES = 4_000_000


def join_with_trailing_spaces(words: Column) -> Column:
    """Join words with a space after each, so that texts with the same leading words sort together."""
    return concat_ws(" ", words, lit(""))


def _digest(text: Column) -> Column:
    return substring(unhex(sha2(text, 256)), 1, 16)


def _common_prefix_lengths(paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each path's LCP length with the previous path and its own length, both in words."""
    words, offsets = split_words(paths)
    lengths = np.diff(offsets)
    lcp = np.minimum(lengths, np.concatenate([[0], lengths[:-1]]))
    rows, positions = ragged_indices(lcp)
    is_mismatch = pc.not_equal(
        words.take(offsets[rows] + positions), words.take(offsets[rows - 1] + positions)
    )
    is_mismatch = is_mismatch.to_numpy(zero_copy_only=False)
    np.minimum.at(lcp, rows[is_mismatch], positions[is_mismatch])
    return lcp, lengths


def _search_subtrees(leaves: pa.Table, _: np.ndarray, window: int) -> pa.Table:
    """Find the smallest ``doc_id`` containing each window, given the sorted leaves of complete subtrees.

    The leaves under a deep internal node share a right-maximal repeat. A second tree, built on the preceding
    words, extends the match to the left. Two windows that start ``lookback`` words before their suffixes are
    equal if the suffixes share a node at depth ``window - lookback`` in the forward tree and a node at depth
    ``lookback`` in the backward tree.
    """
    doc_ids = leaves["doc_id"].to_numpy()
    before = leaves["before"].combine_chunks()
    forward_lcp, after_lengths = _common_prefix_lengths(
        leaves["after"].combine_chunks()
    )
    backward_order = pc.sort_indices(before).to_numpy()
    backward_rank = np.argsort(backward_order)
    backward_lcp, before_lengths = _common_prefix_lengths(before.take(backward_order))
    before_lengths = before_lengths[backward_rank]

    offsets = lengths_to_offsets(before_lengths + after_lengths - window + 1)
    first_doc_ids = np.empty(offsets[-1], np.int64)
    for lookback in range(before_lengths.max() + 1):
        rows = np.flatnonzero(
            (before_lengths >= lookback) & (after_lengths >= window - lookback)
        )
        node_keys = (
            np.cumsum(forward_lcp < window - lookback)[rows] << 32
            | np.cumsum(backward_lcp < lookback)[backward_rank[rows]]
        )
        group_ids = np.unique(node_keys, return_inverse=True)[1]
        min_doc_ids = np.full(len(rows), doc_ids.max())
        np.minimum.at(min_doc_ids, group_ids, doc_ids[rows])
        first_doc_ids[offsets[rows] + before_lengths[rows] - lookback] = min_doc_ids[
            group_ids
        ]
    return pa.table(
        {
            "leaf": leaves["leaf"],
            "firsts": pa.ListArray.from_arrays(offsets, first_doc_ids),
        }
    )


def _assign_prefixes(
    leaves: DataFrame, max_length: int, max_leaves: int, scratch: ScratchSpace
) -> tuple[DataFrame, bool]:
    """Assign each leaf a ``prefix`` hash, extending the prefix until at most ``max_leaves`` leaves share it.

    Leaves whose subtree is still oversized at ``max_length`` words get a null prefix. The second return
    value indicates whether any such leaves exist.
    """
    leaves = leaves.withColumn("prefix", lit(None).cast("long"))
    for length in sorted(
        {min(4**power, max_length) for power in range(max_length.bit_length() + 1)}
    ):
        leaves = leaves.withColumn(
            "tried", xxhash64(substring_index("after", " ", length))
        )
        counts = leaves.filter(col("prefix").isNull()).groupBy("tried").count()
        oversized = scratch.table(counts.filter(col("count") > max_leaves))
        num_oversized = oversized.count()
        leaves = leaves.join(
            (
                broadcast(oversized)
                if num_oversized <= _MAX_BROADCAST_PREFIXES
                else oversized
            ),
            "tried",
            "left",
        )
        accepted_prefix = when(col("count").isNull(), col("tried"))
        leaves = leaves.withColumn("prefix", coalesce("prefix", accepted_prefix)).drop(
            "tried", "count"
        )
        if num_oversized == 0:
            break
    return leaves, num_oversized > 0


def _search_oversized_subtrees(
    leaves: DataFrame, window: int, scratch: ScratchSpace
) -> DataFrame:
    """Find the smallest ``doc_id`` per window by exploding the leaves into windows and grouping by digest.

    This uses the whole window as the prefix, so each subtree reduces to a single node.
    """

    def hash_windows(words: Column) -> Column:
        starts = sequence(lit(1), size(words) - window + 1)
        return transform(
            starts,
            lambda start: _digest(
                join_with_trailing_spaces(F.slice(words, start, window))
            ),
        )

    words = concat(reverse(words_of(col("before"))), words_of(col("after")))
    suffixes = leaves.select(
        "leaf", "doc_id", posexplode(bind(words, hash_windows)).alias("place", "node")
    )
    nodes = scratch.table(suffixes.groupBy("node").agg(F.min("doc_id").alias("first")))
    sorted_windows = sort_array(collect_list(struct("place", "first")))
    return (
        suffixes.join(nodes, "node")
        .groupBy("leaf")
        .agg(sorted_windows["first"].alias("firsts"))
    )


def with_first_documents(
    suffixes: DataFrame,
    window: int,
    min_suffix_words: int,
    subtree_leaves: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Replace ``before`` and ``after`` with ``firsts``, the smallest ``doc_id`` containing each window.

    Identical windows must be split into ``before`` and ``after`` at the same word, with at least
    ``min_suffix_words`` words after the split. Identical suffixes are deduplicated into one leaf. Each
    subtree has at most ``subtree_leaves`` leaves.
    """
    suffixes = scratch.table(
        suffixes.withColumn("leaf", _digest(concat_ws("\n", "before", "after")))
    )
    leaves = scratch.table(
        suffixes.groupBy("leaf", "before", "after").agg(F.min("doc_id").alias("doc_id"))
    )
    half_partition_size = leaves.count() // (
        2 * int(scratch.spark.conf.get("spark.sql.shuffle.partitions"))
    )
    max_leaves = min(subtree_leaves, max(half_partition_size, _SMALL_SUBTREE_LEAVES))

    leaves, has_oversized = _assign_prefixes(
        leaves, min_suffix_words, max_leaves, scratch
    )
    has_prefix = col("prefix").isNotNull()
    search = partial(_search_subtrees, window=window)
    first_docs = map_sorted_groups(
        leaves.filter(has_prefix),
        ["prefix"],
        "after",
        search,
        "leaf binary, firsts array<long>",
    )
    if has_oversized:
        first_docs = first_docs.unionByName(
            _search_oversized_subtrees(leaves.filter(~has_prefix), window, scratch)
        )
    return (
        suffixes.drop("before", "after")
        .join(scratch.table(first_docs), "leaf")
        .drop("leaf")
    )
