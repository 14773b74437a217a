import random

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs,
    sample_words,
    collect_results,
    words,
)
from tickloom.llm.classifier import CoTrainingConfig, train_classifier
from tickloom.runtime import settings_frame

SCHEMA = "doc_id long, text string, source string, lang string"

# Synthetic placeholders for toxic and spam words.
TOXIC_WORDS = ["grobble", "snarx", "vexwit"]
SPAM_WORDS = ["buyzz", "cheapzz", "winzz"]


def make_labels(spark, rows):
    return settings_frame(spark, rows, "doc_id long, quality int, toxic int")


def test_classifies_unlabelled_documents_accurately(spark):
    rng = random.Random(16)
    ground_truth = [
        (doc_id, int(rng.random() < 0.75), int(rng.random() < 0.2))
        for doc_id in range(1200)
    ]

    def make_document(doc_id: int, quality: int, toxic: int) -> tuple:
        tokens = sample_words(rng, rng.randrange(40, 120)) + rng.choices(
            TOXIC_WORDS, k=4 * toxic
        )
        low_quality_text = rng.choice(
            [" | ".join(tokens), " ".join(tokens + SPAM_WORDS * 3)]
        )
        return (
            doc_id,
            " ".join(tokens) if quality else low_quality_text,
            rng.choice(["a", "b", None]),
            "en",
        )

    rows = [make_document(*row) for row in ground_truth]
    rows += [rows[0], *((None, text, None, None) for text in EDGE_CASE_TEXTS)]
    labels = make_labels(
        spark,
        [
            *ground_truth[:600],
            ground_truth[1],
            (2, None, None),
            (None, 1, 1),
            (9999, 0, 0),
        ],
    )
    config = CoTrainingConfig(pseudo_labels=30, max_labelled=500)
    classifier = train_classifier(make_docs(spark, rows, SCHEMA), labels, config)
    results = collect_results(classifier.score(make_docs(spark, rows, SCHEMA)))
    predictions = {row["doc_id"]: row["keep"] for row in results}
    assert (
        sum(
            predictions[doc_id] == (quality and not toxic)
            for doc_id, quality, toxic in ground_truth[600:]
        )
        >= 0.97 * 600
    )
    assert (
        classifier.pseudo_labelled > 0
        and len(results) == len(rows)
        and results[0] == results[1]
    )
    assert all(
        0 <= row["quality_score"] <= 1 and 0 <= row["toxic_score"] <= 1
        for row in results
    )
    assert not any(row["keep"] for row in results if not words(row["text"]))


def test_content_view_learns_unseen_words_from_metadata_pseudo_labels(spark):
    rng = random.Random(17)

    def make_document(doc_id: int, extra_words: list[str], source: str) -> tuple:
        return (
            doc_id,
            " ".join(sample_words(rng, 60 - len(extra_words)) + extra_words),
            source,
            "en",
        )

    rows = [
        (
            make_document(n, [], "library")
            if n % 2
            else make_document(n, [SPAM_WORDS[n >= 300]] * 5, "farm")
        )
        for n in range(700)
    ]
    docs = make_docs(spark, rows, SCHEMA)
    labels = make_labels(spark, [(n, n % 2, 0) for n in range(300)])
    test_docs = make_docs(
        spark, [make_document(0, [SPAM_WORDS[1]] * 5, "elsewhere")], SCHEMA
    )
    baseline, co_trained = (
        train_classifier(docs, labels, CoTrainingConfig(rounds=n))
        .score(test_docs)
        .first()
        for n in (0, 1)
    )
    assert baseline.keep and not co_trained.keep


def test_scores_default_to_one_half_without_labels_or_documents(spark):
    docs = make_docs(spark, [(1, "some text", "a", "en")], SCHEMA)
    for train_docs in (docs, docs.limit(0)):
        classifier = train_classifier(
            train_docs, make_labels(spark, []), CoTrainingConfig(rounds=1)
        )
        (row,) = collect_results(classifier.score(docs))
        assert (row["quality_score"], row["toxic_score"], row["keep"]) == (
            0.5,
            0.5,
            True,
        )
    assert collect_results(classifier.score(docs.limit(0))) == []
