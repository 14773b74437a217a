"""Score documents with a trigram language model stored as a sharded Elias-Fano trie.

N-grams are stored in reverse order (predicted word first, then its context), so the longest prefix match holds
the score. All nodes of a bigram are in the same shard, so scoring a token takes a single shard lookup.
The model and the vocabulary stay distributed throughout, and no n-gram is pruned.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, lit, posexplode

from tickloom.llm import parcels
from tickloom.llm.arrays import (
    stack_columns,
    hash_to_bucket,
    chain,
    run_starts,
    splitmix64,
    stable_argsort,
)
from tickloom.llm.scratch import ScratchSpace
from tickloom.llm.trie import Level, lookup_longest_prefixes, open_levels, write_levels
from tickloom.llm.vocabulary import END, Unigrams, Vocabulary, build_word_blocks
from tickloom.sources.files import Location

# The hot bigram threshold scales with the corpus so that at most this many are broadcast.
_MAX_HOT_PAIRS = 1 << 20

# Batch sizes, in tokens, for sorting and for lookups within a sorted batch. They keep the search in the CPU cache.
_SORTED_TOKENS = 1_000_000
_LOOKUP_TOKENS = 1 << 15


@dataclass(frozen=True)
class SmoothingConfig:
    """Dirichlet smoothing settings: a context's counts are mixed with pseudo-counts from the next lower order.

    A bigram context gets ``trigram_prior`` pseudo-counts. A unigram context gets ``bigram_prior`` times the
    square root of its count, since frequent words keep being followed by new ones. Log10 probabilities are
    quantised to multiples of ``1 / steps``.
    """

    bigram_prior: float = 50.0
    trigram_prior: float = 100.0
    steps: int = 64

    def __post_init__(self) -> None:
        if min(self.bigram_prior, self.trigram_prior, self.steps) <= 0:
            raise ValueError("priors and steps must be positive")


@dataclass(frozen=True)
class _ShardLayout:
    """Broadcast model metadata that determines each n-gram's shard and stored value.

    To avoid skew, the trigrams of a hot bigram (one with a large share of all tokens) are salted across all
    shards, and its count is stored here instead. A bigram's backoff weight is applied as soon as the bigram is
    matched, which is one token early (Heafield et al., EMNLP 2012). The document total is unchanged.
    """

    unigrams: Unigrams
    smoothing: SmoothingConfig
    shards: int
    hot_pairs: np.ndarray
    hot_counts: np.ndarray

    def hot_count(self, word: np.ndarray, prev_word: np.ndarray) -> np.ndarray:
        """Return the count of each hot bigram, and 0 for all other bigrams."""
        if not len(self.hot_pairs):
            return np.zeros(len(word), np.int64)
        hashes = chain(word, prev_word).view(np.int64)
        indices = np.minimum(
            np.searchsorted(self.hot_pairs, hashes), len(self.hot_pairs) - 1
        )
        return self.hot_counts[indices] * (self.hot_pairs[indices] == hashes)

    def shard(
        self, word: np.ndarray, prev_word: np.ndarray, prev2_word: np.ndarray
    ) -> np.ndarray:
        salt = prev2_word * (self.hot_count(word, prev_word) > 0)
        return hash_to_bucket(word << 42 ^ prev_word << 21 ^ salt, self.shards)

    def value(
        self,
        word: np.ndarray,
        prev_word: np.ndarray,
        bigram_counts: np.ndarray,
        trigram_counts: np.ndarray | int = 0,
        trigrams_per_bigram: np.ndarray | int = 1,
    ) -> np.ndarray:
        """Compute quantised log probabilities. Each bigram spans ``trigrams_per_bigram`` entries of ``trigram_counts``."""
        trigram_prior = self.smoothing.trigram_prior
        context_counts = self.unigrams.count(prev_word)
        prior = self.smoothing.bigram_prior * np.sqrt(context_counts + 1)
        bigram_prob = np.repeat(
            (bigram_counts + prior * self.unigrams.probability(word))
            / (context_counts + prior),
            trigrams_per_bigram,
        )
        next_backoff = np.repeat(
            trigram_prior / (trigram_prior + bigram_counts * (word != END)),
            trigrams_per_bigram,
        )
        return np.rint(
            np.log10((bigram_prob + trigram_counts / trigram_prior) * next_backoff)
            * self.smoothing.steps
        ).astype(np.int64)


def _extract_trigrams(
    batches: parcels.Batches, training_only: bool
) -> Iterator[parcels.Records]:
    """For each block, yield every token's word ID, the two preceding word IDs and its document index."""
    for block in (block for batch in batches for block in batch.to_struct_array()):
        (word,) = parcels.unpack(block["tokens"].as_py())
        prev_word = np.roll(word, 1)
        doc_indices = np.cumsum(prev_word == END) - 1
        columns = [
            word,
            prev_word,
            np.roll(word, 2) * (prev_word != END),
            doc_indices + block["block"].as_py(),
        ]
        if training_only:
            is_training = block["training"].values.to_numpy(zero_copy_only=False)[
                doc_indices
            ]
            columns = [column[is_training] for column in columns]
        yield columns


def _find_hot_pairs(
    corpus: DataFrame, unigrams: Unigrams, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and the counts of bigrams that occur more than ``threshold`` times.

    Both words of such a bigram must also exceed the threshold, so rarer words are filtered out first.
    """
    frequent_id_bound = int(
        unigrams.first_ids[1:][unigrams.counts[:-1] > threshold].max(initial=0)
    )

    def count_bigrams(batches: parcels.Batches) -> Iterator[pa.RecordBatch]:
        for word, prev_word, _, _ in _extract_trigrams(batches, training_only=True):
            is_frequent = (word < frequent_id_bound) & (prev_word < frequent_id_bound)
            hashes = chain(word[is_frequent], prev_word[is_frequent]).view(np.int64)
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), names=["pair", "count"]
            )

    totals = (
        corpus.mapInArrow(count_bigrams, "pair long, count long")
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
    )
    hot_pairs = totals.filter(col("count") > threshold).toArrow().sort_by("pair")
    return hot_pairs["pair"].to_numpy(), hot_pairs["count"].to_numpy()


def _count_block_trigrams(
    batches: parcels.Batches, layout: Broadcast
) -> Iterator[parcels.Records]:
    """Pre-aggregate trigram counts per block. Most trigrams occur once, so only those sharing a hash are compared."""
    for *trigram, _ in _extract_trigrams(batches, training_only=True):
        hashes = splitmix64(trigram[0] << 42 ^ trigram[1] << 21 ^ trigram[2]).astype(
            np.uint32
        )
        order = stable_argsort(hashes)
        run_lengths = np.diff(run_starts(hashes.take(order)), append=len(order))
        duplicate_candidates = order[np.repeat(run_lengths > 1, run_lengths)]
        starts = run_starts(*(column.take(duplicate_candidates) for column in trigram))
        counts = np.ones(len(order), np.int32)
        counts[duplicate_candidates] = 0
        counts[duplicate_candidates[starts]] = np.diff(
            starts, append=len(duplicate_candidates)
        )
        deduped_indices = np.flatnonzero(counts)
        trigram = [column.take(deduped_indices) for column in trigram]
        yield layout.value.shard(*trigram), *trigram, counts.take(deduped_indices)


def _build_levels(records: np.ndarray, layout: _ShardLayout) -> list[Level]:
    """Build the unigram, bigram and trigram trie levels. A document's first word has a bigram but no trigram."""
    word, prev_word, prev2_word, counts = (
        stack_columns(records).take(stable_argsort(*records[:3]), axis=0).T
    )
    word_starts = run_starts(word)
    bigram_starts = run_starts(word, prev_word)
    trigram_starts = run_starts(word, prev_word, prev2_word)

    bigram = word[bigram_starts], prev_word[bigram_starts]
    bigram_counts = np.maximum(
        np.add.reduceat(counts, bigram_starts), layout.hot_count(*bigram)
    )
    has_trigram = prev_word[trigram_starts] != END
    trigram_counts = np.add.reduceat(counts, trigram_starts)[has_trigram]
    trigram_starts = trigram_starts[has_trigram]
    pointers = np.searchsorted(trigram_starts, np.append(bigram_starts, len(word)))
    return [
        Level.build(
            np.array([0, len(word_starts)]),
            word[word_starts],
            np.zeros(len(word_starts), np.int64),
        ),
        Level.build(
            np.searchsorted(bigram_starts, np.append(word_starts, len(word))),
            bigram[1],
            layout.value(*bigram, bigram_counts),
        ),
        Level.build(
            pointers,
            prev2_word[trigram_starts],
            layout.value(*bigram, bigram_counts, trigram_counts, np.diff(pointers)),
        ),
    ]


def _write_shards(
    batches: parcels.Batches, layout: Broadcast, folder: str
) -> Iterator[pa.RecordBatch]:
    """Write one file per shard. Paths are unique per task attempt, and only the successful attempt's are listed."""
    for shard, records in parcels.receive(batches):
        path = f"{folder}/{shard}-{uuid.uuid4().hex}.arrow"
        write_levels(_build_levels(records[1:], layout.value), path)
        yield pa.record_batch({"bucket": [shard], "file": [path]})


def _emit_lookup_requests(
    batches: parcels.Batches, layout: Broadcast
) -> Iterator[parcels.Records]:
    for *trigram, doc_indices in _extract_trigrams(batches, training_only=False):
        yield layout.value.shard(*trigram), *trigram, doc_indices


def _look_up_scores(
    batches: parcels.Batches, layout: Broadcast
) -> Iterator[parcels.Records]:
    open_levels_cached = lru_cache(maxsize=1)(open_levels)
    for path, (_, *trigram, doc_indices) in parcels.receive(
        batches, "file", _SORTED_TOKENS
    ):
        order = stable_argsort(*trigram[:2])
        scores = np.empty(len(doc_indices), np.int64)
        trigram_rows = stack_columns(trigram)
        for indices in np.array_split(order, len(order) // _LOOKUP_TOKENS + 1):
            lookup_keys = np.ascontiguousarray(trigram_rows.take(indices, axis=0).T)
            depths, chunk_scores = lookup_longest_prefixes(
                open_levels_cached(path) if path else [], lookup_keys
            )
            unmatched_bigrams = lookup_keys[:2, depths < 2]
            chunk_scores[depths < 2] = layout.value.value(
                *unmatched_bigrams, layout.value.hot_count(*unmatched_bigrams)
            )
            scores[indices] = chunk_scores
        yield doc_indices, scores


@dataclass(frozen=True)
class TrigramModel:
    """A trained trigram model. Its files and training ``corpus`` are valid only while its scratch folder exists."""

    vocabulary: Vocabulary
    layout: Broadcast
    files: DataFrame
    corpus: DataFrame

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        training: Column,
        model_scratch: ScratchSpace,
        smoothing: SmoothingConfig = SmoothingConfig(),
        shard_tokens: int = 800_000,
    ) -> "TrigramModel":
        """Train on all rows where ``training`` is true. ``shard_tokens`` affects only memory use and speed."""
        with ScratchSpace(model_scratch.spark, "word-blocks") as scratch:
            blocks = scratch.table(build_word_blocks(docs, training))
            vocabulary = Vocabulary.count(blocks, model_scratch)
            corpus = model_scratch.table(vocabulary.encode(blocks))

        sc = model_scratch.spark.sparkContext
        num_tokens = vocabulary.unigrams.total
        num_shards = max(num_tokens // shard_tokens + 1, sc.defaultParallelism)
        hot_pairs = _find_hot_pairs(
            corpus,
            vocabulary.unigrams,
            max(num_tokens // num_shards // 4, num_tokens // _MAX_HOT_PAIRS),
        )
        layout = sc.broadcast(
            _ShardLayout(vocabulary.unigrams, smoothing, num_shards, *hot_pairs)
        )

        folder = Location(model_scratch.spark, model_scratch.folder) / "trie"
        folder.make_folder()
        counts = parcels.partition_by_bucket(
            parcels.send(
                corpus, partial(_count_block_trigrams, layout=layout), num_shards
            )
        )
        write_fn = partial(_write_shards, layout=layout, folder=folder.absolute())
        return cls(
            vocabulary,
            layout,
            model_scratch.table(
                counts.mapInArrow(write_fn, "bucket long, file string")
            ),
            corpus,
        )

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Score ``docs``, or by default all documents passed to ``train``; see :func:`score_documents`."""
        with ScratchSpace(self.files.sparkSession, "scores") as scratch:
            corpus, num_shards = self.corpus, self.layout.value.shards
            if docs is not None:
                corpus = scratch.table(
                    self.vocabulary.encode(
                        scratch.table(build_word_blocks(docs, lit(False)))
                    )
                )
            requests = parcels.send(
                corpus, partial(_emit_lookup_requests, layout=self.layout), num_shards
            ).join(self.files, "bucket", "left")
            requests = requests.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket"
            )
            totals = parcels.sum_by_key(
                requests,
                partial(_look_up_scores, layout=self.layout),
                corpus.count() // 8 + 1,
            )

            doc_fields = arrays_zip(
                "doc_ids", "training", "n_tokens", "n_known", "base_score"
            )
            doc_rows = corpus.select("block", posexplode(doc_fields)).withColumn(
                "key", col("block") + col("pos")
            )
            scores = doc_rows.join(totals, "key").select(
                col("col.doc_ids").alias("doc_id"),
                (~col("col.training")).alias("held_out"),
                "col.n_tokens",
                "col.n_known",
                lit(self.vocabulary.unigrams.total).cast("long").alias("train_tokens"),
                "col.base_score",
                (col("total") / self.layout.value.smoothing.steps).alias("score"),
            )
            return scratch.result(
                scores.withColumn(
                    "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
                )
            )


def score_documents(
    docs: DataFrame, training: Column, smoothing: SmoothingConfig = SmoothingConfig()
) -> DataFrame:
    """Train a trigram model on the rows where ``training`` is true, and score every row.

    Each text is tokenised into words with A-Z lowercased, followed by an end token. The result has ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10 probability
    of the text under add-one unigrams (``base_score``) and under the model (``score``), and ``perplexity``.
    Other input columns are dropped.

    A null or empty text yields only the end token. Rows with a null ``training`` are held out. Duplicate rows
    are each trained on and scored, and IDs, including nulls, are passed through. With no training data,
    all scores are 0.
    """
    with ScratchSpace(docs.sparkSession, "language-model") as model_scratch:
        return TrigramModel.train(docs, training, model_scratch, smoothing).score()
