"""Word counting and word id encoding for a vocabulary too large for a single machine.

The corpus is split into blocks of whole documents. Only each block's distinct words are shuffled, which limits
skew: a word that makes up a third of the corpus costs no more than one that occurs once per block. Words are
identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    shiftleft,
)

from tickloom.llm.arrays import lengths_to_offsets
from tickloom.llm.documents import text_or_empty
from tickloom.llm.ordering import with_rank
from tickloom.llm.parcels import Batches, pack, unpack
from tickloom.llm.scratch import ScratchSpace
from tickloom.llm.words import iter_chunks, hash_words

# End-of-document token, also used as the context of the first word. This value is both its hash and its id.
END = 0

_BLOCK_BYTES = 6 << 20

# A long packs a word id or document index (low bits) with its dictionary code or partition id (high bits).
_LOW_BITS = 38

_BLOCKS_SCHEMA = """block long, doc_ids array<long>, training array<boolean>, codes binary,
    words array<long>, counts array<int>"""
_CORPUS_SCHEMA = """block long, doc_ids array<long>, training array<boolean>, tokens binary,
    n_tokens array<long>, n_known array<long>, base_score array<double>"""


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded counts by word id. Ids after ``END`` are assigned in descending order of count.

    N tokens have at most sqrt(2 N) distinct counts, which bounds the size. The last run is the
    single id shared by all out-of-vocabulary words.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    @property
    def distinct(self) -> int:
        return int(self.first_ids[-1])

    @property
    def total(self) -> int:
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    @property
    def unknown(self) -> int:
        return max(self.distinct, END + 1)

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, side="right") - 1]

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return unigram probabilities with add-one smoothing, including for out-of-vocabulary words."""
        return (self.count(ids) + 1) / (self.total + self.distinct + 1)


def _single_row_batch(**columns: object) -> pa.RecordBatch:
    def to_array(value: object) -> pa.Array:
        is_list = isinstance(value, np.ndarray | pa.Array)
        return (
            pa.ListArray.from_arrays([0, len(value)], value)
            if is_list
            else pa.array([value])
        )

    return pa.record_batch({name: to_array(value) for name, value in columns.items()})


def _encode_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    block_id = TaskContext.get().partitionId() << _LOW_BITS
    for chunk in iter_chunks(batches, size=_BLOCK_BYTES):
        hashed = (
            hash_words(pc.ascii_lower(subchunk["text"]))
            for subchunk in iter_chunks([chunk])
        )
        tokens = [
            np.insert(hashes.view(np.int64), offsets[1:], END)
            for hashes, offsets in hashed
        ]
        encoded = pa.array(np.concatenate([[END], *tokens])).dictionary_encode()
        codes = encoded.indices.to_numpy()[1:]
        doc_lengths = np.diff(np.flatnonzero(codes == END), prepend=-1)
        is_training = np.repeat(
            chunk["training"].to_numpy(zero_copy_only=False), doc_lengths
        )
        yield _single_row_batch(
            block=block_id,
            doc_ids=chunk["doc_id"],
            training=chunk["training"],
            codes=pack([codes]),
            words=encoded.dictionary,
            counts=np.bincount(
                codes[is_training], minlength=len(encoded.dictionary)
            ).astype(np.int32),
        )
        block_id += chunk.num_rows


def build_word_blocks(docs_df: DataFrame, is_training: Column) -> DataFrame:
    """Dictionary-encode documents into blocks of distinct ``words``, their training ``counts`` and token ``codes``.

    Documents in a block are numbered consecutively from ``block``, and the numbers are globally unique.
    """
    input_df = docs_df.select(
        col("doc_id").cast("long"), text_or_empty(), coalesce(is_training, lit(False))
    )
    return input_df.toDF("doc_id", "text", "training").mapInArrow(
        _encode_blocks, _BLOCKS_SCHEMA
    )


@dataclass(frozen=True)
class Vocabulary:
    """A table mapping each training ``word`` to its ``id``, with the unigram counts for those ids."""

    ids: DataFrame
    unigrams: Unigrams

    @classmethod
    def count(cls, blocks_df: DataFrame, storage: ScratchSpace) -> "Vocabulary":
        """Count the training words across all blocks and persist the id table in ``storage``."""
        block_counts_df = blocks_df.select(
            inline(arrays_zip("words", "counts"))
        ).filter(col("counts") > 0)
        counts_df = block_counts_df.groupBy(col("words").alias("word")).agg(
            (-F.sum("counts")).alias("rarity")
        )
        with ScratchSpace(storage.spark, "vocabulary") as scratch:
            counts_df = scratch.table(
                counts_df.withColumn("is_word", col("word") != END)
            )
            ids_df = storage.table(
                with_rank(
                    counts_df, "id", ["is_word", "rarity", "word"], scratch
                ).select("word", "id")
            )
            runs = counts_df.groupBy("is_word", "rarity").count().toArrow()
        runs = runs.sort_by([("is_word", "ascending"), ("rarity", "ascending")])
        return cls(
            ids_df,
            Unigrams(
                lengths_to_offsets(runs["count"].to_numpy()),
                np.append(-runs["rarity"].to_numpy(), 0),
            ),
        )

    def encode(self, blocks_df: DataFrame) -> DataFrame:
        """Encode each block as word ids in ``tokens``, with per-document token counts and unigram scores."""
        code_ids_df = blocks_df.select(
            "block", posexplode("words").alias("code", "word")
        ).join(self.ids, "word")
        packed_entry = shiftleft(col("code").cast("long"), _LOW_BITS) + col("id")
        entries_df = code_ids_df.select(
            "block", packed_entry.alias("entry")
        ).repartition("block")
        entries_df = entries_df.groupBy("block").agg(
            collect_list("entry").alias("entries")
        )
        joined_df = blocks_df.select("block", "doc_ids", "training", "codes").join(
            entries_df, "block", "left"
        )
        unigrams_broadcast = blocks_df.sparkSession.sparkContext.broadcast(
            self.unigrams
        )

        def remap_codes(batches: Batches) -> Iterator[pa.RecordBatch]:
            unigrams = unigrams_broadcast.value
            for block in (
                block for batch in batches for block in batch.to_struct_array()
            ):
                (codes,), entries = (
                    unpack(block["codes"].as_py()),
                    block["entries"].values.to_numpy(),
                )
                ids = np.full(codes.max() + 1, unigrams.unknown)
                ids[entries >> _LOW_BITS] = entries & ((1 << _LOW_BITS) - 1)
                ids[END] = END
                offsets = np.append(0, np.flatnonzero(codes == END) + 1)
                yield _single_row_batch(
                    block=block["block"].as_py(),
                    doc_ids=block["doc_ids"].values,
                    training=block["training"].values,
                    tokens=pack([ids[codes]]),
                    n_tokens=np.diff(offsets),
                    n_known=np.add.reduceat(
                        (unigrams.count(ids) > 0)[codes], offsets[:-1], dtype=np.int64
                    ),
                    base_score=np.add.reduceat(
                        np.log10(unigrams.probability(ids))[codes], offsets[:-1]
                    ),
                )

        return joined_df.withColumn("entries", coalesce("entries", array())).mapInArrow(
            remap_codes, _CORPUS_SCHEMA
        )
