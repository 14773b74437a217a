"""Benchmark decontamination using latent semantic retrieval.

Each corpus passage is matched against the benchmark passages by cosine similarity in a latent space. The text
around each candidate is then verified against the full item by longest common subsequence and answer matching.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
)

from tickloom.llm.arrays import splitmix64
from tickloom.llm.documents import (
    DOC_KEY,
    join_results,
    select_key_and_text,
    text_or_empty,
)
from tickloom.llm.latent import (
    CosineIndex,
    Passages,
    embed,
    fit_term_vectors,
    iter_term_chunks,
    normalize_rows,
)
from tickloom.llm.ordering import with_exclusive_prefix_sum
from tickloom.llm.parcels import Batches
from tickloom.llm.scratch import ScratchSpace
from tickloom.llm.words import (
    pack_binary_lists,
    iter_chunks,
    hash_terms,
    unpack_binary_lists,
)
from tickloom.runtime import settings_frame

_LEAKS_SCHEMA = "doc_id long, text_key long, item_id long, overlap double"


@dataclass(frozen=True)
class ContaminationConfig:
    """Configuration for :func:`find_contamination`.

    A text leaks an item if the fraction of the item's words it contains in order is at least ``copy_overlap``,
    or at least ``paraphrase_overlap`` when it also contains the answer. Matching ``quoted_words`` consecutive
    words also counts, regardless of item length. The benchmark is searched in blocks of ``block_words`` words
    to limit the broadcast size.
    """

    passage_words: int = 7
    rank: int = 32
    power_iterations: int = 0
    filings: int | None = 4
    min_cosine: float = 0.65
    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.6
    quoted_words: int = 30
    block_words: int = 100_000
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.passage_words, self.rank, self.block_words) < 1:
            raise ValueError("passage_words, rank and block_words must be at least 1")
        if self.quoted_words < 2 * self.passage_words - 1:
            raise ValueError(
                "quoted_words must hold a whole passage wherever a text is cut"
            )


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, using a bit-parallel DP row stored in one integer."""
    position_masks: dict[int, int] = {}
    for position, term in enumerate(left):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    row = full_mask = (1 << len(left)) - 1
    for term in right:
        if matches := row & position_masks.get(term, 0):
            row = (row + matches | row - matches) & full_mask
    return len(left) - row.bit_count()


def longest_aligned_match(item: np.ndarray, text: np.ndarray, item_start: int) -> int:
    """Return the length of the longest matching run with the item aligned at ``item_start``, which may be negative."""
    item = item[max(-item_start, 0) :]
    text = text[max(item_start, 0) :]
    aligned_length = min(len(item), len(text))
    mismatches = np.flatnonzero(item[:aligned_length] != text[:aligned_length])
    return int(np.diff(mismatches, prepend=-1, append=aligned_length).max()) - 1


def _with_term_hashes(df: DataFrame, **text_cols: str) -> DataFrame:
    """Replace text columns with their 32-bit term hashes. ``text_cols`` maps output names to input columns."""
    passthrough_df = df.drop(*text_cols.values())
    passthrough_cols = passthrough_df.columns

    def encode_terms(texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_terms(texts)
        return pack_binary_lists(splitmix64(hashes).astype(np.uint32), offsets)

    def hash_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            terms = {
                name: encode_terms(chunk[column]) for name, column in text_cols.items()
            }
            yield pa.record_batch(
                {name: chunk[name] for name in passthrough_cols} | terms
            )

    schema = passthrough_df.withColumns(
        {name: lit(None).cast("binary") for name in text_cols}
    ).schema
    sanitized_cols = {
        column: make_valid_utf8(text_or_empty(column)) for column in text_cols.values()
    }
    return df.withColumns(sanitized_cols).mapInArrow(hash_batches, schema)


class _BenchmarkBlock:
    """A block of benchmark items, indexed at stride 1 so copies match regardless of corpus passage boundaries."""

    def __init__(
        self, items: pa.Table, term_vectors: np.ndarray, search: ContaminationConfig
    ):
        self._search = search
        self._term_vectors = term_vectors
        self._ids = items["item_id"].to_pylist()
        self._answers = items["answer_terms"].to_pylist()
        self._terms, self._offsets = unpack_binary_lists(
            items["terms"].combine_chunks(), np.uint32
        )
        self._items, self._starts, self._passages = Passages(
            search.passage_words, 1
        ).cut(self._terms, self._offsets)
        self._index = CosineIndex(
            normalize_rows(embed(self._passages, term_vectors)),
            search.filings,
            search.seed,
        )

    def _candidates(
        self, rows: np.ndarray, starts: np.ndarray, passages: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return (text row, item index, item start in the text) for similar passages sharing at least half their words."""
        candidates = set()
        for query_idx, match_idx in self._index.search(
            normalize_rows(embed(passages, self._term_vectors)), self._search.min_cosine
        ):
            is_equal = (
                passages[query_idx][:, :, None] == self._passages[match_idx][:, None, :]
            )
            is_similar = (
                2
                * np.minimum(
                    is_equal.any(axis=1).sum(axis=1), is_equal.any(axis=2).sum(axis=1)
                )
                >= passages.shape[1]
            )
            query_idx = query_idx[is_similar]
            match_idx = match_idx[is_similar]
            item_starts = starts[query_idx] - self._starts[match_idx]
            candidates.update(
                zip(
                    rows[query_idx].tolist(),
                    self._items[match_idx].tolist(),
                    item_starts.tolist(),
                )
            )
        return candidates

    def leaks(
        self, terms: np.ndarray, offsets: np.ndarray, passages: Passages
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (text row, item ID, overlap) for each candidate that passes verification."""
        search = self._search
        for row, item_idx, item_start in self._candidates(
            *passages.cut(terms, offsets)
        ):
            item_terms = self._terms[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ]
            answer = (
                self._answers[item_idx]
                or item_terms[-max(len(item_terms) // 5, 4) :].tobytes()
            )
            margin = len(item_terms) // 2 + len(answer) // item_terms.itemsize
            text = terms[offsets[row] : offsets[row + 1]]
            context = text[
                max(item_start - margin, 0) : item_start + len(item_terms) + margin
            ]
            lcs_words = lcs_length(item_terms.tolist(), context.tolist())
            threshold = (
                search.paraphrase_overlap
                if answer in context.tobytes()
                else search.copy_overlap
            )
            is_quoted = (
                lcs_words >= search.quoted_words
                and longest_aligned_match(item_terms, text, item_start)
                >= search.quoted_words
            )
            if (overlap := lcs_words / len(item_terms)) >= threshold or is_quoted:
                yield row, self._ids[item_idx], overlap


def _search_block(
    batches: Batches, block: Broadcast, passages: Passages
) -> Iterator[pa.RecordBatch]:
    for chunk, terms, offsets in iter_term_chunks(batches):
        if leaks := set(block.value.leaks(terms, offsets, passages)):
            rows, item_ids, overlaps = map(list, zip(*leaks))
            leak_cols = {"item_id": pa.array(item_ids, pa.int64()), "overlap": overlaps}
            yield pa.record_batch(
                {name: chunk[name].take(rows) for name in DOC_KEY} | leak_cols
            )


def _find_leaks(
    docs: DataFrame,
    items: DataFrame,
    search: ContaminationConfig,
    scratch: ScratchSpace,
) -> Iterator[DataFrame]:
    """Yield a DataFrame of leaks for each benchmark block."""
    word_count = col("words")
    items = _with_term_hashes(items, terms="text", answer_terms="answer").withColumn(
        "words", expr("length(terms) div 4")
    )
    items = scratch.table(items.filter(word_count >= search.passage_words))
    min_item_words = items.agg(F.min(word_count)).first()[0]
    if min_item_words is None:
        return
    passages = Passages(
        search.passage_words,
        min(search.passage_words, min_item_words - search.passage_words + 1),
    )
    corpus = scratch.table(_with_term_hashes(select_key_and_text(docs), terms="text"))
    term_vectors = fit_term_vectors(
        corpus, passages, search.rank, search.power_iterations, search.seed
    )

    total_words = word_count + expr("length(answer_terms) div 4")
    items = with_exclusive_prefix_sum(
        items, "before", total_words, ["item_id", "terms"], scratch
    )
    items = scratch.table(
        items.withColumn("block", expr(f"before div {search.block_words}"))
    )
    for (block_id,) in items.select("block").distinct().collect():
        block = _BenchmarkBlock(
            items.filter(col("block") == block_id).toArrow().sort_by("before"),
            term_vectors,
            search,
        )
        broadcast_block = scratch.spark.sparkContext.broadcast(block)
        yield scratch.table(
            corpus.mapInArrow(
                partial(_search_block, block=broadcast_block, passages=passages),
                _LEAKS_SCHEMA,
            )
        )
        broadcast_block.unpersist()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add a ``contaminated`` flag, the ``leaked_items`` and the maximum ``overlap`` with any leaked item.

    ``benchmark`` has an integer ``item_id``, a ``text`` and optionally an answer column named by ``answer_col``.
    A missing answer defaults to the last fifth of the text (at least four words). Case and ASCII punctuation are
    ignored. Verbatim copies and long quotations are always detected, regardless of position or text length; a
    paraphrase is detected if at least one of its passages is similar enough to the original.

    Texts and items shorter than one passage, including null and empty ones, never match, and an empty benchmark
    yields no matches. Overlap thresholds are inclusive. Rows with null IDs and duplicate rows are evaluated by
    their text. An item with a null ID still flags a document but is omitted from ``leaked_items``.
    """
    answers = col(answer_col) if answer_col else lit("")
    items = benchmark.select(
        col("item_id").cast("long"), "text", answers.alias("answer")
    )
    with ScratchSpace(docs.sparkSession, "decontamination") as scratch:
        leaks = reduce(
            DataFrame.union,
            _find_leaks(docs, items, search, scratch),
            settings_frame(scratch.spark, [], _LEAKS_SCHEMA),
        )
        agg_exprs = sort_array(collect_set("item_id")).alias("items"), F.max(
            "overlap"
        ).alias("overlap")
        leaks_by_doc = scratch.result(leaks.groupBy(*DOC_KEY).agg(*agg_exprs))

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "contaminated": result.isNotNull(),
            "leaked_items": coalesce(result["items"], array()),
            "overlap": coalesce(result["overlap"], lit(0.0)),
        }

    return join_results(docs, leaks_by_doc, build_columns)
