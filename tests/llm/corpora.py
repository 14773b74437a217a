"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.runtime import settings_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "One two",
    " a\x0bb\x0cc\rd  ",
    "no\xa0break here\x1cor\x85there",
    "ÉCOLE école 漢字 🙂",
    "nul\x00 nul \x01",
    "x" * 70_000,
    "again " * 300,
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "_row",
    "_ROW_",
    "_found",
    "_computed",
    "_doc_id",
    "_text_key",
    "text_key",
    "row",
    "words",
    "count",
    "leaf",
    "piece",
    "draw",
    "line",
    "terms",
    "facts",
    "a.b",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_vocabulary(size: int) -> list[str]:
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return [
        syllables[n % 70] + syllables[n // 70 % 70] + syllables[n // 4900] * (n >= 4900)
        for n in range(size)
    ]


_VOCABULARY = make_vocabulary(6000)
_ZIPF_WEIGHTS = [1 / (rank + 3) for rank in range(len(_VOCABULARY))]


def sample_words(rng: random.Random, length: int) -> list[str]:
    return rng.choices(_VOCABULARY, _ZIPF_WEIGHTS, k=length)


def apply_random_edits(
    rng: random.Random, original: Sequence[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = rng.choice(_VOCABULARY)
    return edited


def make_docs(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with ``CONFLICTING_COLUMNS`` added to test for name collisions."""
    docs = settings_frame(spark, rows, schema).coalesce(3)
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_results(df: DataFrame) -> list[dict]:
    """Collect rows sorted by ``doc_id`` (nulls last), asserting that the conflicting columns are preserved."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return sorted(rows, key=lambda row: last_if_null(row["doc_id"]))


def last_if_null(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple]:
    """Assign ids starting at -3 and add edge-case texts, a duplicate row, an id with two texts and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], start=-3))
    return [
        *rows,
        rows[1],
        (rows[2][0], texts[-1]),
        (None, texts[0]),
        (None, None),
        (None, "no id at all"),
    ]
