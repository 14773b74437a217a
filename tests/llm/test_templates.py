import math
import random
import re
from collections import Counter, defaultdict

from tests.llm.corpora import (
    make_vocabulary,
    last_if_null,
    make_docs,
    sample_words,
    collect_results,
    with_edge_case_rows,
    words,
)
from tickloom.llm.templates import drop_template_lines


def dropped_lines(rows: list[tuple]) -> dict[tuple, list[int]]:
    def mask_lines(text: str | None) -> list[tuple]:
        lines = map(words, (text or "").split("\n"))
        return [
            tuple(
                "<*>" if re.search(r"[0-9@]|^https?://", token) else token
                for token in line
            )
            for line in lines
        ]

    def get_token_keys(pattern: tuple) -> list[tuple]:
        return [(len(pattern), pattern[:2], *field) for field in enumerate(pattern[2:])]

    def infer_template(pattern: tuple) -> tuple:
        sorted_support = sorted(
            (support[key] for key in get_token_keys(pattern)), reverse=True
        )
        constant_keys = [
            key
            for key in get_token_keys(pattern)
            if 2 * support[key] > sorted_support[math.ceil(len(sorted_support) / 2) - 1]
        ]
        return len(pattern), pattern[:2], *constant_keys

    support = Counter(
        key
        for pattern in {pattern for _, text in rows for pattern in mask_lines(text)}
        for key in get_token_keys(pattern)
    )
    doc_ids_by_template = defaultdict(set)
    for doc_id, text in rows:
        for pattern in filter(None, mask_lines(text)):
            doc_ids_by_template[infer_template(pattern)].add(last_if_null(doc_id))
    return {
        (doc_id, text): [
            line_number
            for line_number, doc_ids in enumerate(
                doc_ids_by_template[infer_template(pattern)]
                for pattern in mask_lines(text)
            )
            if len(doc_ids) >= 3 and min(doc_ids) < last_if_null(doc_id)
        ]
        for doc_id, text in rows
    }


def test_templates_match_reference(spark):
    rng = random.Random(7)

    def make_random_line() -> str:
        tokens = rng.choices(
            ["a", "b", "c", "d", "e7", "http://x", "é@"],
            [9, 5, 2, 1, 1, 1, 1],
            k=rng.randrange(9),
        )
        return (
            rng.choice(["", " "])
            + rng.choice([" ", " ", "  ", "\t"]).join(tokens)
            + rng.choice(["", "\r"])
        )

    texts = [
        "\n".join(make_random_line() for _ in range(rng.randrange(8)))
        for _ in range(200)
    ] + ["a b\nlong text\n" * 20_000]
    rows = with_edge_case_rows(texts)
    expected = dropped_lines(rows)
    docs = make_docs(
        spark,
        [(*row, row[1]) for row in rows],
        "doc_id long, text string, original string",
    )
    actual = collect_results(drop_template_lines(docs))
    assert len(actual) == len(rows)
    for row in actual:
        assert row["dropped_lines"] == expected[row["doc_id"], row["original"]]
        dropped, lines = set(row["dropped_lines"]), enumerate(
            (row["original"] or "").split("\n")
        )
        assert row["text"] == (
            row["original"]
            and "\n".join(
                line for line_number, line in lines if line_number not in dropped
            )
        )


def test_generalises_variable_fields_and_preserves_prose(spark):
    rng = random.Random(8)
    bodies = ["Posted by " + " ".join(sample_words(rng, 6)) for _ in range(6)]
    texts = [
        f"Posted by {name} on {day} May in news\n{bodies[day]}"
        for day, name in enumerate(make_vocabulary(6))
    ]
    cleaned = collect_results(
        drop_template_lines(make_docs(spark, enumerate(texts)), keep_first=False)
    )
    assert [row["text"] for row in cleaned] == bodies


def test_empty_table(spark):
    assert collect_results(drop_template_lines(make_docs(spark, []))) == []
