"""Map-side token counting with a two-tier lookup.

Each text is split into pre-tokens, roughly one per word, whose token counts are summed. Frequent pre-tokens are
looked up in a broadcast table and the rest in a per-worker cache, so few need to be tokenized.
"""

import os
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tickloom.llm.arrays import hash_to_bucket, lengths_to_offsets
from tickloom.llm.documents import text_or_empty
from tickloom.llm.parcels import Batches, tree_aggregate
from tickloom.llm.tokenizer_files import Splitter, Tokenizer, load_tokenizer
from tickloom.llm.words import iter_chunks, hash_slices, raw_bytes

# Longer pre-tokens rarely repeat. Excluding them bounds the memory used by the table and the caches.
_MAX_CACHED_LENGTH = 64


def _most_frequent(*tallies: pa.Table, size: int) -> pa.Table:
    totals = (
        pa.concat_tables(tallies)
        .group_by("values", use_threads=False)
        .aggregate([("counts", "sum")])
    )
    totals = totals.rename_columns({"counts_sum": "counts"})
    return totals.take(np.argsort(-totals["counts"].to_numpy())[:size])


def _count_frequent_pre_tokens(
    batches: Batches, split: Splitter, size: int
) -> pa.Table:
    """Approximate a partition's most frequent pre-tokens and their counts in bounded memory."""
    tallies = [
        pa.table(
            {"values": pa.array([], pa.string()), "counts": pa.array([], pa.int64())}
        )
    ]
    for chunk in iter_chunks(batches, size=4 << 20):
        counts = pa.Table.from_struct_array(split(chunk["text"])[0].value_counts())
        tallies.append(
            counts.filter(
                pc.less_equal(pc.binary_length(counts["values"]), _MAX_CACHED_LENGTH)
            )
        )
        if sum(map(len, tallies)) > 4 * size:
            tallies = [_most_frequent(*tallies, size=size)]
    return _most_frequent(*tallies, size=size)


@dataclass(frozen=True)
class LengthTable:
    """Linear-probing hash table of token counts, keyed by 64-bit pre-token hash. A count of 0 marks an empty slot."""

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, lengths: np.ndarray) -> "LengthTable":
        table = cls(
            np.zeros(3 * len(hashes) + 1, np.uint64),
            np.zeros(3 * len(hashes) + 1, np.uint16),
        )
        pending = np.arange(len(hashes))
        slots = hash_to_bucket(hashes, len(table.hashes))
        while len(pending):
            is_empty = table.lengths[slots] == 0
            table.hashes[slots[is_empty]] = hashes[pending[is_empty]]
            inserted = table.hashes[slots] == hashes[pending]
            table.lengths[slots[inserted]] = lengths[pending[inserted]]
            pending = pending[~inserted]
            slots = (slots[~inserted] + 1) % len(table.hashes)
        return table

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each hash, or 0 on a miss."""
        lengths = np.zeros(len(hashes), np.int64)
        pending = np.arange(len(hashes))
        slots = hash_to_bucket(hashes, len(self.hashes))
        while len(pending):
            stored = self.lengths[slots]
            found = self.hashes[slots] == hashes[pending]
            lengths[pending] = stored * found
            collisions = np.flatnonzero((stored > 0) & ~found)
            pending = pending[collisions]
            slots = (slots[collisions] + 1) % len(self.hashes)
        return lengths


class TokenCounter:
    """Count tokens using a lookup table and a cache. Workers reuse broadcasts, so the cache persists across tasks."""

    def __init__(self, tokenizer: Tokenizer, top_pre_tokens: pa.Array, cache_size: int):
        self._tokenizer = tokenizer
        self._cache_size = cache_size
        self._cache: dict[str, int] = {}
        lengths = np.array(
            tokenizer.lengths(top_pre_tokens.to_pylist()), dtype=np.int64
        )
        self._table = LengthTable.build(
            hash_slices(*raw_bytes(top_pre_tokens))[lengths > 0], lengths[lengths > 0]
        )

    def _through_cache(self, pre_tokens: list[str]) -> np.ndarray:
        lengths = np.array(
            [self._cache.get(pre_token, 0) for pre_token in pre_tokens], dtype=np.int64
        )
        misses = [pre_tokens[index] for index in np.flatnonzero(lengths == 0).tolist()]
        lengths[lengths == 0] = new_lengths = self._tokenizer.lengths(misses)
        if len(self._cache) > self._cache_size:
            self._cache.clear()
        self._cache.update(
            entry
            for entry in zip(misses, new_lengths)
            if len(entry[0]) <= _MAX_CACHED_LENGTH
        )
        return lengths

    def count(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, offsets = self._tokenizer.split(texts)
        lengths = self._table.lookup(hash_slices(*raw_bytes(pre_tokens)))
        misses = np.flatnonzero(lengths == 0)
        encoded = pre_tokens.take(misses).dictionary_encode()
        lengths[misses] = self._through_cache(encoded.dictionary.to_pylist())[
            encoded.indices.to_numpy()
        ]
        return np.diff(lengths_to_offsets(lengths)[offsets])


def count_tokens(
    docs_df: DataFrame,
    model_file: str,
    folder: str | None = None,
    table_size: int = 1 << 17,
    cache_size: int = 1 << 18,
) -> DataFrame:
    """Add ``n_tokens``, the tokenizer library's exact count for the full text, with no special tokens added.

    ``model_file`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file. It is resolved on the
    submitting machine relative to ``folder``, which defaults to ``$TOKENIZER_DIR``. A first pass finds the
    ``table_size`` most frequent pre-tokens; each task emits only one summary of that size. Each worker caches
    about ``cache_size`` additional pre-tokens. Both sizes affect performance only.

    Null and empty texts have 0 tokens, texts are never truncated or padded, and invalid UTF-8 is replaced with
    U+FFFD. SentencePiece treats special-token strings as plain text, while ``tokenizers`` counts each as one
    token. Only ``text`` is read, so rows with null ids and duplicate rows are counted like any others.
    """
    tokenizer = load_tokenizer(
        Path(folder or os.environ.get("TOKENIZER_DIR", ""), model_file)
    )
    text = make_valid_utf8(text_or_empty()).alias("text")
    count_partition = partial(
        _count_frequent_pre_tokens, split=tokenizer.split, size=table_size
    )
    top_pre_tokens = tree_aggregate(
        docs_df.select(text), count_partition, partial(_most_frequent, size=table_size)
    )
    counter = TokenCounter(
        tokenizer, top_pre_tokens["values"].combine_chunks(), cache_size
    )
    counter_broadcast = docs_df.sparkSession.sparkContext.broadcast(counter)

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [counter_broadcast.value.count(chunk["text"]) for chunk in chunks]
            )
        )

    return docs_df.withColumn("n_tokens", count_tokens_udf(text))
