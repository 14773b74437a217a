import random

import pytest

from tests.llm.corpora import (
    apply_random_edits,
    last_if_null,
    make_docs,
    sample_words,
    collect_results,
    with_edge_case_rows,
    words,
)
from tickloom.llm.substrings import remove_repeated_passages


def expected_removed_positions(rows: list[tuple], window: int) -> dict[tuple, set[int]]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        return list(
            zip(
                *(
                    tokens[offset:]
                    for tokens in [words(text)]
                    for offset in range(window)
                )
            )
        )

    first_doc_by_ngram = {}
    for doc_id, text in sorted(rows, key=lambda row: last_if_null(row[0])):
        for ngram in extract_ngrams(text):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    return {
        (doc_id, text): {
            start + offset
            for start, ngram in enumerate(extract_ngrams(text))
            if first_doc_by_ngram[ngram] != doc_id
            for offset in range(window)
        }
        for doc_id, text in rows
    }


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options: int
) -> None:
    expected = expected_removed_positions(rows, window)
    docs = make_docs(
        spark,
        [(*row, row[1]) for row in rows],
        "doc_id long, text string, original string",
    )
    actual = collect_results(remove_repeated_passages(docs, window, **options))
    assert len(actual) == len(rows) and any(expected.values())
    for row in actual:
        removed, spans = expected[row["doc_id"], row["original"]], row["removed_spans"]
        assert [
            position for span in spans for position in range(span["start"], span["end"])
        ] == sorted(removed)
        assert all(
            span["end"] < next_span["start"]
            for span, next_span in zip(spans, spans[1:])
        )
        assert row["n_removed"] == len(removed)
        assert words(row["text"]) == [
            word
            for position, word in enumerate(words(row["original"]))
            if position not in removed
        ]
        assert removed or row["text"] == row["original"]


def test_duplicate_documents_and_passages_near_window_length(spark):
    rng = random.Random(1)
    base_doc = sample_words(rng, 400)
    long_doc = sample_words(rng, 30_000)
    texts = [
        base_doc,
        long_doc,
        base_doc,
        apply_random_edits(rng, base_doc, 4),
        apply_random_edits(rng, long_doc, 200),
        sample_words(rng, 60) * 3,
    ]
    texts += [
        [*sample_words(rng, 9), *base_doc[start : start + size], "end"]
        for size in (49, 50, 51)
        for start in range(0, 300, 7)
    ]
    assert_matches_brute_force(
        spark,
        with_edge_case_rows(
            [rng.choice([" ", "\n", " \t"]).join(text) for text in texts]
        ),
        50,
    )


@pytest.mark.parametrize(("window", "subtree_leaves"), [(1, 1000), (9, 1000), (7, 6)])
def test_small_vocabulary_with_many_shared_prefixes(
    spark, tiny_arrow_batches, window, subtree_leaves
):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "a\x01", "ab"], [6, 1, 2], k=rng.randrange(40)))
        for _ in range(40)
    ]
    assert_matches_brute_force(
        spark, with_edge_case_rows(texts), window, subtree_leaves=subtree_leaves
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs = make_docs(spark, [(1, "b c d"), (2, "  a\nb  c d e\n\nf ")])
    assert [
        row["text"] for row in collect_results(remove_repeated_passages(docs, 3))
    ] == ["b c d", "  a\ne\n\nf "]


def test_empty_table(spark):
    assert collect_results(remove_repeated_passages(make_docs(spark, []))) == []
