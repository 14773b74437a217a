import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from tests.llm.corpora import (
    make_docs,
    sample_words,
    collect_results,
    with_edge_case_rows,
)
from tests.support import get_physical_plan
from tickloom.llm.plans import TOKENIZER
from tickloom.llm.tokenizer_files import load_tokenizer
from tickloom.llm.tokens import count_tokens

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def load_reference_tokenizer() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"table_size": 20, "cache_size": 10}, {"table_size": 0}]
)
def test_counts_match_reference_across_cache_tiers(spark, tiny_arrow_batches, sizes):
    rng = random.Random(4)
    parts = [
        " ",
        "  ",
        " " * 19,
        "▁",
        "\n",
        "\r",
        ";",
        "the",
        "é",
        "漢",
        "🙂",
        "12",
        "\x00",
    ]
    parts += ["<s>", "</s>", "<unk>", "<0x41>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(400)] + [
        " ".join(sample_words(rng, 300_000))
    ]
    rows = with_edge_case_rows(texts)
    tokenizer = load_reference_tokenizer()
    counts_df = count_tokens(make_docs(spark, rows), TOKENIZER, **sizes)
    assert "Exchange" not in get_physical_plan(counts_df)
    actual = collect_results(counts_df)
    assert len(actual) == len(rows)
    assert [row["n_tokens"] for row in actual] == [
        len(tokenizer.encode(row["text"] or "")) for row in actual
    ]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(21)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\xa0",
        "\x85",
        "\u1680",
        "\u2003",
        "\u3000",
        "\x1c",
        "\u0301",
    ]
    parts += [
        "the",
        "The",
        "'s",
        "'",
        "é",
        "漢",
        "🙂",
        "12",
        "!",
        "\x00",
        "<",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(count)]


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_counts_match_reference_for_json_tokenizers(spark, name):
    rows = with_edge_case_rows(
        [*make_edge_case_texts(500), " ".join(sample_words(random.Random(22), 20_000))]
    )
    tokenizer = tokenizers.Tokenizer.from_file(str(get_tokenizer_path(name)))
    actual = collect_results(
        count_tokens(make_docs(spark, rows), name, table_size=200, cache_size=100)
    )
    expected = [
        len(tokenizer.encode(row["text"] or "", add_special_tokens=False))
        for row in actual
    ]
    assert len(actual) == len(rows) and [row["n_tokens"] for row in actual] == expected


def test_byte_level_pre_tokenization_preserves_token_ids():
    tokenizer = tokenizers.Tokenizer.from_file(
        str(get_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    )
    texts = make_edge_case_texts(10_000)

    def encode(*parts: str) -> list[int]:
        return [
            token_id
            for part in parts
            for token_id in tokenizer.encode(part, add_special_tokens=False).ids
        ]

    pre_tokens, offsets = load_tokenizer(
        get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    ).split(pa.array(texts))
    assert len(pre_tokens) > len(texts)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert encode(*pre_tokens[start:end].to_pylist()) == encode(text)


def test_counts_ignore_truncation_and_padding_and_handle_multiword_tokens(
    spark, tmp_path
):
    tokenizer = tokenizers.Tokenizer.from_file(
        str(get_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    )
    tokenizer.add_tokens(["of the"])
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=2)
    tokenizer.save(str(tmp_path / "changed.json"))
    docs = make_docs(spark, enumerate(["of the", "one two three"]))
    assert [
        row["n_tokens"]
        for row in collect_results(count_tokens(docs, "changed.json", str(tmp_path)))
    ] == [1, 3]


def test_rejects_unsupported_file_extension():
    with pytest.raises(ValueError, match="ends in .model or .json"):
        load_tokenizer(Path("vocabulary.txt"))


def test_empty_table(spark):
    assert collect_results(count_tokens(make_docs(spark, []), TOKENIZER)) == []
