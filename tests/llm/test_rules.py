import random
from collections import Counter

from tests.llm.corpora import (
    make_docs,
    sample_words,
    collect_results,
    with_edge_case_rows,
    words,
)
from tests.support import get_physical_plan
from tickloom.llm.rules import QualityRules, apply_quality_rules


def reference_metrics(text: str | None) -> dict[str, object]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(tokens) < 50 or 2 * n_repeat_words > len(tokens),
    }


def test_metrics_match_reference(spark):
    rng = random.Random(5)
    parts = ["a ", "b ", "ab ", "\n", "\r\n", "#", "🙂<"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(150))) for _ in range(200)]
    rows = with_edge_case_rows(
        [*texts, "a a a", "a a a a", " ".join(sample_words(rng, 200_000))]
    )
    actual = collect_results(apply_quality_rules(make_docs(spark, rows)))
    assert len(actual) == len(rows)
    for row in actual:
        assert reference_metrics(row["text"]).items() <= row.items()
        assert not (row["base_failed"] and row["kept"])


def test_drops_low_quality_lines_and_rejects_documents_with_excessive_loss(spark):
    body = " ".join(sample_words(random.Random(6), 120)) + "."
    bad_lines = [
        "Home | News | About",
        "Back to top",
        "All rights reserved.",
        "a heading",
        "BUY!! NOW!! $$$ cheap.",
    ]
    texts = [
        "\n".join([bad_lines[0], body, "", *bad_lines[1:]]),
        "\n".join([body, body.replace(" ", " | ")[::-1]]),
        body,
        None,
    ]
    cleaned, rejected, unchanged, null_doc = collect_results(
        apply_quality_rules(make_docs(spark, enumerate(texts)))
    )
    assert (cleaned["kept"], cleaned["clean_text"]) == (True, body + "\n")
    assert [
        cleaned[f"n_{rule}_lines"]
        for rule in ("navigation", "boilerplate", "punctuation")
    ] == [2, 1, 2]
    assert (rejected["kept"], rejected["base_failed"], rejected["clean_text"]) == (
        False,
        False,
        body,
    )
    assert (unchanged["kept"], unchanged["lost_share"], unchanged["clean_text"]) == (
        True,
        0,
        body,
    )
    assert (null_doc["kept"], null_doc["lost_share"], null_doc["clean_text"]) == (
        False,
        0,
        "",
    )


def test_thresholds_are_inclusive(spark):
    docs = make_docs(
        spark,
        enumerate(
            ["a b c.\nxyz", "a b c.\nwxyz", "a b c.", "a b c a b c d e f g h i."]
        ),
    )
    actual = collect_results(apply_quality_rules(docs, QualityRules(min_words=4)))
    assert [row["kept"] for row in actual] == [True, False, False, True]


def test_filter_evaluates_rules_once_without_python_udf_or_shuffle(spark):
    plan = get_physical_plan(
        apply_quality_rules(spark.range(3).selectExpr("string(id) AS text")).filter(
            "kept"
        )
    )
    assert (
        plan.count("regexp_replace") == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_empty_table(spark):
    assert collect_results(apply_quality_rules(make_docs(spark, []))) == []
