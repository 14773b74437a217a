"""Exact substring deduplication with prefix-partitioned suffix trees.

The trees are sparse. Each window is anchored at its minimizer, the phrase with the smallest hash. The anchor
depends only on content, so identical windows select the same one and adjacent windows usually share one.
Indexing only the suffixes at anchors therefore misses no duplicates. Hashes are only used to select the
suffixes; the trees compare the actual words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    array_prepend,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    lit,
    nvl,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tickloom.llm.arrays import chain, ragged_indices, run_starts, sliding_reduce
from tickloom.llm.documents import (
    DOC_KEY,
    join_results,
    hint_shuffle_hash,
    bind,
    select_key_and_text,
    words_of,
)
from tickloom.llm.parcels import Batches
from tickloom.llm.scratch import ScratchSpace
from tickloom.llm.suffix_trees import join_with_trailing_spaces, with_first_documents
from tickloom.llm.words import iter_chunks, hash_words

_ANCHORS_SCHEMA = (
    "doc_id long, text_key long, phrase long, anchor int, start int, end int"
)


def _find_anchors(
    batches: Batches, window: int, phrase_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per anchor with its phrase hash, its position and the word range covered by its windows."""
    for chunk in iter_chunks(batches):
        hashes, offsets = hash_words(chunk["text"])
        phrase_hashes = sliding_reduce(hashes, phrase_words, chain)
        hash_position_keys = phrase_hashes >> 32 << 32 | np.arange(
            len(phrase_hashes), dtype=np.uint64
        )
        minimizer_positions = sliding_reduce(
            hash_position_keys, window - phrase_words + 1, np.minimum
        ).astype(np.uint32)

        rows, starts = ragged_indices(np.maximum(np.diff(offsets) - window + 1, 0))
        anchors = minimizer_positions[offsets[rows] + starts]
        runs = run_starts(anchors)
        ends = starts[runs] + np.diff(runs, append=len(anchors)) + window - 1
        rows, anchors = rows[runs], anchors[runs]
        yield pa.record_batch(
            {
                **{name: chunk[name].take(rows) for name in DOC_KEY},
                "phrase": phrase_hashes[anchors].view(np.int64),
                "anchor": (anchors - offsets[rows]).astype(np.int32),
                "start": starts[runs].astype(np.int32),
                "end": ends.astype(np.int32),
            }
        )


def _find_candidate_suffixes(
    texts: DataFrame, window: int, phrase_words: int
) -> DataFrame:
    """Return the suffixes whose anchor phrase occurs in multiple documents. No others can match across documents."""
    with ScratchSpace(texts.sparkSession, "anchors") as scratch:
        anchors = texts.mapInArrow(
            partial(_find_anchors, window=window, phrase_words=phrase_words),
            _ANCHORS_SCHEMA,
        )
        anchors = scratch.table(anchors)
        phrases = anchors.groupBy("phrase").agg(
            (F.min("doc_id") < F.max("doc_id")).alias("shared")
        )
        shared_anchors = anchors.join(
            scratch.table(phrases.filter("shared")), "phrase", "left_semi"
        )
        anchors_by_doc = scratch.result(
            shared_anchors.groupBy(*DOC_KEY).agg(
                collect_set(struct("start", "anchor", "end")).alias("at")
            )
        )

    def extract_suffix(words: Column, span: Column) -> Column:
        before = reverse(
            F.slice(words, span["start"] + 1, span["anchor"] - span["start"])
        )
        after = F.slice(words, span["anchor"] + 1, span["end"] - span["anchor"])
        return struct(
            span["start"].alias("start"),
            join_with_trailing_spaces(before).alias("before"),
            join_with_trailing_spaces(after).alias("after"),
        )

    suffixes = bind(
        words_of(col("text")),
        lambda words: transform(
            sort_array("at"), lambda span: extract_suffix(words, span)
        ),
    )
    return texts.join(hint_shuffle_hash(anchors_by_doc), DOC_KEY).select(
        *DOC_KEY, inline(suffixes)
    )


def _merge_windows(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into maximal spans. ``starts`` must be sorted in ascending order."""

    def find_boundaries(direction: int) -> Column:
        return F.filter(
            starts,
            lambda start, i: nvl(
                F.abs(get(starts, i + direction) - start) > window, lit(True)
            ),
        )

    def build_span(first_start: Column, last_start: Column) -> Column:
        return struct(first_start.alias("start"), (last_start + window).alias("end"))

    return zip_with(find_boundaries(-1), find_boundaries(1), build_span)


def _remove_spans(text: Column, spans: Column) -> Column:
    def keep_outside_spans(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    return array_join(
        bind(regexp_extract_all(text, lit(r"\s*\S+\s*"), 0), keep_outside_spans), ""
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, subtree_leaves: int = 10_000
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs in a document with a smaller id.

    Windows are matched against the original input, before any removal. ``removed_spans`` holds the ``start``
    and exclusive ``end`` word offsets of each maximal removed passage, and ``n_removed`` is the number of
    words removed. The remaining words keep their trailing whitespace. ``subtree_leaves`` limits memory use
    per task and does not affect the result.

    Null texts and texts shorter than a window are unchanged, as are passages that repeat only within one
    id, whether in a single text or across rows. Null ids are treated as a single id that sorts last.
    """
    if window < 1 or subtree_leaves < 1:
        raise ValueError("window and subtree_leaves must be at least 1")
    phrase_words = max(window // 3, 1)
    suffixes = _find_candidate_suffixes(select_key_and_text(docs), window, phrase_words)
    with ScratchSpace(docs.sparkSession, "substrings") as scratch:
        matches = with_first_documents(
            suffixes, window, phrase_words, subtree_leaves, scratch
        )
        starts = transform(
            "firsts",
            lambda first_doc_id, offset: when(
                first_doc_id < col("doc_id"), col("start") + offset
            ),
        )
        duplicates = matches.filter(array_min("firsts") < col("doc_id")).withColumn(
            "starts", array_compact(starts)
        )
        duplicates = duplicates.groupBy(*DOC_KEY).agg(
            sort_array(flatten(collect_set("starts"))).alias("starts")
        )
        spans = bind(col("starts"), lambda starts: _merge_windows(starts, window))
        passages = scratch.result(duplicates.select(*DOC_KEY, spans.alias("spans")))

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = coalesce(result["spans"], array())
        return {
            "text": when(result.isNull(), col("text")).otherwise(
                _remove_spans(col("text"), spans)
            ),
            "removed_spans": spans,
            "n_removed": aggregate(
                spans,
                lit(0).cast("long"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
        }

    return join_results(docs, passages, build_output_columns)
