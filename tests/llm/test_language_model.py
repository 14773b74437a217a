import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    lower_ascii,
    make_docs,
    sample_words,
    with_edge_case_rows,
    words,
)
from tests.support import assert_same_rows, collect_rows
from tickloom.llm.language_model import SmoothingConfig, TrigramModel, score_documents
from tickloom.llm.scratch import ScratchSpace


class ReferenceModel:
    """Dict-based model with the same smoothing and no quantization. The start token is None; the end token is ''."""

    def __init__(
        self, texts: list[str | None], smoothing: SmoothingConfig = SmoothingConfig()
    ):
        self.smoothing = smoothing
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.contexts = Counter()
        for ngram, count in self.counts.items():
            self.contexts[ngram[:-1]] += count
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    @staticmethod
    def grams(text: str | None) -> list[tuple]:
        tokens = (None, *words(lower_ascii(text)), "")
        return [tokens[max(end - 3, 0) : end] for end in range(2, len(tokens) + 1)]

    def probability(self, ngram: tuple) -> float:
        context_count = self.contexts[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (context_count + len(self.vocabulary) + 1)
        prior = (
            self.smoothing.trigram_prior
            if len(ngram) == 3
            else self.smoothing.bigram_prior * math.sqrt(context_count + 1)
        )
        return (self.counts[ngram] + prior * self.probability(ngram[1:])) / (
            context_count + prior
        )

    def result(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        scores = (
            sum(math.log10(self.probability(ngram[-order:])) for ngram in ngrams)
            for order in (1, 3)
        )
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            self.contexts[()],
            *scores,
        )


COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def test_probabilities_sum_to_one_for_each_context():
    model = ReferenceModel(["a b a b c", "b a", "", "a b"])
    for context in [
        (None,),
        (None, "a"),
        ("a", "b"),
        ("b", "c"),
        ("new", "a"),
        ("a", "new"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in [*model.vocabulary, "new"]
        ) == pytest.approx(1)


def test_sharded_trie_scores_match_reference_model(spark, tiny_arrow_batches):
    rng = random.Random(11)
    smoothing = SmoothingConfig(3.0, 2.0, steps=1 << 30)
    texts = [
        " Of the ".join(sample_words(rng, rng.randrange(30))) for _ in range(60)
    ] + [" ".join(sample_words(rng, 3000))]
    rows = with_edge_case_rows(texts)
    test_rows = list(enumerate(["unseen of the unseen", "", texts[3], "of of"]))
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 4 != 0],
        smoothing,
    )
    with ScratchSpace(spark, "test") as scratch:
        model = TrigramModel.train(
            make_docs(spark, rows),
            col("doc_id") % 4 != 0,
            scratch,
            smoothing,
            shard_tokens=400,
        )
        assert len(model.layout.value.hot_pairs) > 0
        for scored_df, input_rows in (
            (model.score(), rows),
            (model.score(make_docs(spark, test_rows)), test_rows),
        ):
            assert_same_rows(
                collect_rows(scored_df, *COLUMNS),
                [(doc_id, *reference.result(text)) for doc_id, text in input_rows],
                1e-7,
            )


def test_held_out_text_scores_better_than_unigram_baseline_and_shuffled_text(spark):
    rng = random.Random(12)
    phrases = [sample_words(rng, 5) for _ in range(40)]
    texts = [
        [word for phrase in rng.choices(phrases, k=20) for word in phrase]
        for _ in range(300)
    ]
    texts = [" ".join(text) for text in (rng.sample(texts[0], 100), *texts)]
    scored_df = score_documents(make_docs(spark, enumerate(texts)), col("doc_id") > 1)
    shuffled, original = sorted(scored_df.filter("held_out").collect())
    assert (
        original.score > original.base_score + 50
        and original.perplexity < shuffled.perplexity / 5
    )
    assert original.score == pytest.approx(
        ReferenceModel(texts[2:]).result(texts[1])[-1], abs=original.n_tokens / 128
    )


def test_empty_training_set_and_empty_table(spark):
    scored_df = score_documents(make_docs(spark, [(1, "a b"), (2, None)]), lit(False))
    assert collect_rows(scored_df, *COLUMNS) == [(1, 3, 0, 0, 0, 0), (2, 1, 0, 0, 0, 0)]
    assert score_documents(make_docs(spark, []), lit(True)).collect() == []
