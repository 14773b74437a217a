import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpora import (
    apply_random_edits,
    last_if_null,
    lower_ascii,
    make_docs,
    sample_words,
    collect_results,
    with_edge_case_rows,
    words,
)
from tests.support import assert_same_rows, collect_rows
from tickloom.llm.jaccard import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from tickloom.llm.shingles import SimilarityConfig


def brute_force_components(
    rows: list[tuple], ngram: int, threshold: Fraction
) -> dict[tuple, tuple]:
    """Compute each row's shingle count and connected component id by comparing all pairs."""
    shingles = {}
    for row in rows:
        tokens = words(lower_ascii(row[1]))
        shingles[row] = {
            tuple(tokens[start : start + ngram])
            for start in range(max(len(tokens) - ngram + 1, 1))
        } - {()}
    components = {row: {row} for row in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= threshold * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {
        row: (
            len(shingles[row]),
            min((member[0] for member in components[row]), key=last_if_null),
        )
        for row in shingles
    }


def assert_matches_brute_force(
    spark, rows: list[tuple], similarity: SimilarityConfig
) -> None:
    expected = brute_force_components(
        rows, similarity.ngram, Fraction(str(similarity.threshold))
    )
    results = collect_results(group_near_duplicates(make_docs(spark, rows), similarity))
    assert len(results) == len(rows)
    assert {
        (row["doc_id"], row["text"]): (row["n_shingles"], row["component_id"])
        for row in results
    } == expected


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 0.9), SimilarityConfig(fragments=3)]
)
def test_components_match_brute_force_for_clusters_chains_and_shared_passages(
    spark, similarity
):
    rng = random.Random(2)
    base = sample_words(rng, 150)
    passage = sample_words(rng, 90)
    long_text = sample_words(rng, 20_000)
    chain = [sample_words(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *chain,
        long_text,
        apply_random_edits(rng, long_text, 150),
        *[base] * 5,
        [word.upper() for word in base],
    ]
    texts += [
        apply_random_edits(rng, base, rng.randrange(8))[rng.randrange(12) :]
        for _ in range(120)
    ]
    texts += [passage + sample_words(rng, rng.randrange(30)) for _ in range(40)]
    rng.shuffle(texts)
    assert_matches_brute_force(
        spark, with_edge_case_rows([" ".join(text) for text in texts]), similarity
    )


def test_finds_edges_missed_by_hub_comparisons(spark, tiny_arrow_batches):
    rng = random.Random(3)
    texts = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randrange(3, 9)))
        for _ in range(160)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), SimilarityConfig(1, 0.7))


def test_finds_all_similar_distinct_sets_and_pairs_duplicates_with_first_occurrence(
    spark,
):
    rng = random.Random(4)
    shingles = [set(rng.sample("abcdefghij", rng.randrange(1, 9))) for _ in range(120)]
    canonical_ids = [
        doc_id
        for doc_id, members in enumerate(shingles)
        if shingles.index(members) == doc_id
    ]
    edges = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in combinations(canonical_ids, 2)
    ]
    edges += [
        (shingles.index(members), doc_id, 1.0)
        for doc_id, members in enumerate(shingles)
        if doc_id not in canonical_ids
    ]
    pairs_df = find_similar_pairs(
        make_docs(spark, enumerate(map(" ".join, shingles))), SimilarityConfig(1, 0.75)
    )
    assert_same_rows(
        collect_rows(pairs_df), [edge for edge in edges if edge[2] >= 0.75]
    )


def test_keeps_one_row_per_component_and_threshold_is_inclusive(spark):
    nine_words = "a b c d e f g h i"
    rows = [
        (5, nine_words),
        (4, f"{nine_words} j"),
        (4, f"{nine_words} j"),
        (6, "a b c d e f g h"),
        (7, None),
        (8, None),
        (None, nine_words),
    ]
    results = collect_results(
        drop_near_duplicates(
            make_docs(spark, [*rows, (None, "alone")]), SimilarityConfig(1, 0.9)
        )
    )
    assert [row["doc_id"] for row in results] == [4, 6, 7, 8, None]


def test_empty_table(spark):
    assert collect_results(group_near_duplicates(make_docs(spark, []))) == []
