"""Detection of price moves relative to an anchor price that resets after each move.

Every move depends on the previous one, but a high-volume market can still be split across tasks.
For any entry anchor, the first move in a block of ticks is at a new high or low of that block,
and all later moves depend on the block alone. This allows a three-step algorithm:

1. Summarize each block as its new highs and lows, each with the exit anchor it would lead to.
2. Propagate the anchor from block to block using these small summaries.
3. Find the moves in each block, starting from its entry anchor.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.functions.moves import min_move_cents, build_sparse_tables
from tickloom.operators.groups import map_sorted_groups
from tickloom.operators.series import BLOCK_KEY

_BLOCK_KEY_SCHEMA = "market_id string, block int"


def find_next_moves(cents: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the index of the next move for each tick taken as the anchor, or ``len(cents)`` if there is none.

    Uses vectorized binary lifting: sparse tables give the high and low of every range of 2**level
    ticks, and ranges that stay within the threshold are skipped, longest first.
    """
    size = len(cents)
    highs, lows = build_sparse_tables(cents)
    min_move = min_move_cents(cents, threshold)
    position = np.arange(1, size + 1)
    for level in reversed(range(len(highs))):
        idx = np.minimum(position, size - 1)
        within_threshold = (highs[level][idx] - cents < min_move) & (
            cents - lows[level][idx] < min_move
        )
        position = np.minimum(position + within_threshold * 2**level, size)
    return position


def _last_anchors(cents: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the block's exit anchor for each tick taken as the anchor."""
    next_moves = find_next_moves(cents, threshold)
    last_idx = np.where(next_moves < len(cents), next_moves, np.arange(len(cents)))
    while not np.array_equal(jump_idx := last_idx[last_idx], last_idx):
        last_idx = jump_idx
    return cents[last_idx]


def _first_move_candidates(cents: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Flag new highs and lows until they span twice the threshold, which guarantees a move from any anchor."""
    high = np.maximum.accumulate(cents)
    low = np.minimum.accumulate(cents)
    within_threshold = (high - low) // 2 < min_move_cents(high, threshold)
    return np.append(True, (np.diff(high - low) > 0) & within_threshold[:-1])


def _summarize_blocks(
    threshold: Fraction, rows: pa.Table, offsets: np.ndarray
) -> pa.Table:
    """Return one row per block with its candidate first-move prices and their exit anchors (``leaves_at``)."""
    prices, exit_anchors = [], []
    for cents in np.split(rows["cents"].to_numpy(), offsets[1:-1]):
        is_candidate = _first_move_candidates(cents, threshold)
        prices.append(cents[is_candidate])
        exit_anchors.append(_last_anchors(cents, threshold)[is_candidate])
    blocks = rows.select(BLOCK_KEY).take(offsets[:-1])
    return blocks.append_column("prices", pa.array(prices)).append_column(
        "leaves_at", pa.array(exit_anchors)
    )


def _propagate_anchors(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute entry and exit anchors from sorted block summaries, with one search per block."""
    current_market = anchor = None
    for batch in batches:
        entry_anchors, exit_anchors = [], []
        for market, prices, candidate_exits in zip(
            batch["market_id"].to_pylist(), batch["prices"], batch["leaves_at"]
        ):
            if market != current_market:
                current_market, anchor = market, None
            entry_anchors.append(anchor)
            is_move = anchor is None or np.abs(
                prices.values.to_numpy() - anchor
            ) >= min_move_cents(anchor, threshold)
            if np.any(is_move):
                anchor = candidate_exits[int(np.argmax(is_move))].as_py()
            exit_anchors.append(anchor)
        yield (
            batch.select(BLOCK_KEY)
            .append_column("entry_cents", pa.array(entry_anchors, pa.int64()))
            .append_column("exit_cents", pa.array(exit_anchors, pa.int64()))
        )


def _find_block_moves(
    threshold: Fraction, rows: pa.Table, offsets: np.ndarray
) -> pa.Table:
    """Find the moves in each block, using its first row as the initial anchor."""
    cents = rows["cents"].to_numpy()
    index_pairs = []
    for start, end in pairwise(offsets):
        next_moves = find_next_moves(cents[start:end], threshold) + start
        anchor_idx = start
        while (move_idx := next_moves[anchor_idx - start]) < end:
            index_pairs.append((anchor_idx, move_idx))
            anchor_idx = move_idx
    anchor_indices, move_indices = (
        np.array(index_pairs, dtype=np.int64).reshape(-1, 2).T
    )
    return rows.take(move_indices).append_column(
        "anchor_cents", [cents[anchor_indices]]
    )


def block_anchors(ticks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the entry and exit anchors, in cents, for each market and block.

    ``ticks`` must have ``market_id``, ``block``, ``seq`` and positive ``cents``. A market's first tick
    becomes its anchor, so its first block has a null entry anchor.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    prices = ticks.select(*BLOCK_KEY, "seq", "cents")
    summary_schema = (
        f"{_BLOCK_KEY_SCHEMA}, prices array<bigint>, leaves_at array<bigint>"
    )
    return (
        map_sorted_groups(
            prices,
            BLOCK_KEY,
            "seq",
            partial(_summarize_blocks, threshold),
            summary_schema,
        )
        .repartition("market_id")
        .sortWithinPartitions(*BLOCK_KEY)
        .mapInArrow(
            partial(_propagate_anchors, threshold),
            f"{_BLOCK_KEY_SCHEMA}, entry_cents bigint, exit_cents bigint",
        )
    )


def anchor_moves(
    ticks: DataFrame, anchors: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ticks whose relative change from their anchor is at least ``threshold``, with ``anchor_cents``."""
    # An entry anchor has a null seq, so it sorts first in its block.
    entries = anchors.filter(col("entry_cents").isNotNull()).select(
        *BLOCK_KEY, col("entry_cents").alias("cents")
    )
    rows = ticks.select(*BLOCK_KEY, "seq", "time_raw", "cents").unionByName(
        entries, allowMissingColumns=True
    )
    schema = f"{_BLOCK_KEY_SCHEMA}, seq bigint, time_raw bigint, cents bigint, anchor_cents bigint"
    return map_sorted_groups(
        rows, BLOCK_KEY, "seq", partial(_find_block_moves, threshold), schema
    )
