"""Test the plans on the sample tables against reference implementations of their operators."""

import hashlib
import zlib
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import words
from tests.llm.test_jaccard import brute_force_components
from tests.llm.test_language_model import COLUMNS, ReferenceModel
from tests.llm.test_rules import reference_metrics
from tests.llm.test_substrings import expected_removed_positions
from tests.llm.test_templates import dropped_lines
from tests.llm.test_tokens import load_reference_tokenizer
from tests.support import assert_same_rows, get_data_dir, group_rows, collect_rows
from tickloom.llm import plans


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_dir("sf0.01")


def table(folder: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{folder}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


@pytest.fixture(scope="module")
def rows(folder) -> list[tuple]:
    return sorted(table(folder, "documents", "doc_id", "text"))


def test_stratified_shards(spark, folder, rows):
    shards = plans.stratified_shards(spark, folder)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in rows
    ]
    assert (
        collect_rows(shards, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    counts = Counter(collect_rows(shards, "shard"))
    assert len(counts) == 24 and max(counts.values()) - min(counts.values()) <= 1


def test_substring_dedup(spark, folder, rows):
    def expected_row(doc_id: int, text: str, removed: set[int]) -> tuple:
        clean_text = " ".join(
            word for position, word in enumerate(words(text)) if position not in removed
        )
        return (
            doc_id,
            len(words(text)),
            len(removed),
            hashlib.sha256(clean_text.encode()).hexdigest(),
        )

    expected = [
        expected_row(*row, removed)
        for row, removed in expected_removed_positions(rows, 50).items()
    ]
    assert collect_rows(plans.substring_dedup(spark, folder)) == expected


def test_token_counts(spark, folder, rows):
    counts = map(len, load_reference_tokenizer().encode([text for _, text in rows]))
    expected = [
        (doc_id, len(text.encode()), count, count > 4096)
        for (doc_id, text), count in zip(rows, counts)
    ]
    assert collect_rows(plans.token_counts(spark, folder)) == expected


def test_benchmark_contamination(spark, folder, rows):
    items = [text for (text,) in table(folder, "benchmark", "text")]
    exact_match_ids = {
        doc_id for doc_id, text in rows if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in plans.benchmark_contamination(spark, folder).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )


def test_source_mixture(spark, folder, rows):
    mixture = sorted(plans.source_mixture(spark, folder).collect())
    assert [(row.doc_id, row.size) for row in mixture] == [
        (doc_id, len(words(text))) for doc_id, text in rows
    ]
    source_groups = group_rows(mixture, lambda row: row.source).values()
    assert sum(group[0].target for group in source_groups) == pytest.approx(
        1.5 * sum(row.size for row in mixture)
    )
    for group in source_groups:
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= max(row.size for row in group) / 2
        )
        assert all(row.taken <= 2 * row.size for row in group)


def test_quality_scores(spark, folder):
    predictions = dict(
        collect_rows(plans.quality_scores(spark, folder), "doc_id", "keep")
    )
    labels = table(folder, "labels", "doc_id", "quality", "toxic")
    assert sum(
        predictions[doc_id] == (quality and not toxic)
        for doc_id, quality, toxic in labels
    ) > 0.9 * len(labels)


def test_quality_verdicts(spark, folder, rows):
    verdicts = plans.quality_verdicts(spark, folder)
    assert collect_rows(verdicts, "doc_id", *reference_metrics("")) == [
        (doc_id, *reference_metrics(text).values()) for doc_id, text in rows
    ]
    predictions = dict(
        collect_rows(verdicts.filter("NOT base_failed"), "doc_id", "kept")
    )
    labels = table(folder, "labels", "doc_id", "quality")
    correct = [
        predictions[doc_id] == quality
        for doc_id, quality in labels
        if doc_id in predictions
    ]
    assert sum(correct) > 0.98 * len(correct)


def test_line_dedup(spark, folder, rows):
    expected = [
        (doc_id, len(lines)) for (doc_id, _), lines in dropped_lines(rows).items()
    ]
    assert (
        collect_rows(plans.line_dedup(spark, folder), "doc_id", "n_dropped_lines")
        == expected
    )


def test_jaccard_components(spark, folder, rows):
    expected = [
        (doc_id, *result)
        for (doc_id, _), result in brute_force_components(
            rows, 3, Fraction(9, 10)
        ).items()
    ]
    assert collect_rows(plans.jaccard_components(spark, folder)) == expected


def test_language_model_scores(spark, folder, rows):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    reference_model = ReferenceModel(
        [text for doc_id, text in rows if not held_out[doc_id]]
    )
    scores = plans.language_model_scores(spark, folder)
    expected = [(row[0], *reference_model.result(row[1])) for row in rows]
    assert dict(collect_rows(scores, "doc_id", "held_out")) == held_out
    assert_same_rows(
        collect_rows(scores, *COLUMNS[:-1]), [row[:-1] for row in expected]
    )
    for (_, score), (_, n_tokens, *_, exact_score) in zip(
        collect_rows(scores, "doc_id", "score"), expected
    ):
        assert abs(score - exact_score) <= n_tokens / 128
    assert (
        sum(
            score - base_score
            for score, base_score in collect_rows(
                scores.filter("held_out"), "score", "base_score"
            )
        )
        > 0
    )
