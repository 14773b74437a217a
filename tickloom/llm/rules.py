"""Line-level quality filtering: remove bad lines, then reject documents that lose too much text."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.documents import bind, text_or_empty, with_computed, words_of

# Site navigation labels, matched as whole lines, and phrases found in legal and technical notices.
NAVIGATION_LINES = (
    "skip to content",
    "skip to main content",
    "back to top",
    "read more",
    "next page",
    "previous page",
    "home",
    "menu",
    "log in",
    "sign in",
    "sign up",
    "share this",
    "click here",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
)

_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?!\S)|[。！？]"""
_NOISE = r"[#*$%&|<>{}^~]|[!?]{2,}"
_MENU_SEPARATOR = r"[|›•·]|\s[>»/]\s"
_SYMBOL = r"[#*$%&|<>]"

_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`apply_quality_rules`."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 40
    max_noise_percent: int = 10
    menu_item_chars: int = 30
    notice_chars: int = 200


def _first_violated_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line violates, or null. Blank lines always pass."""
    line_length = length(line)
    is_short = line_length <= rules.notice_chars
    is_menu = regexp_count(line, lit(_MENU_SEPARATOR)) >= greatest(
        line_length / rules.menu_item_chars, lit(2)
    )
    is_link = is_short & line.rlike(rf"(?iU)^\W*({'|'.join(NAVIGATION_LINES)})\W*$")
    is_boilerplate = is_short & line.rlike(
        rf"(?i)\b({'|'.join(BOILERPLATE_PHRASES)})\b"
    )
    is_noisy = (
        line_length - length(regexp_replace(line, _NOISE, ""))
    ) / line_length > rules.max_noise_percent / 100
    return (
        when(~line.rlike(r"\S"), None)
        .when(is_menu | is_link, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
    )


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                *(key(get(sorted_items, i + offset)) for offset in (-1, 1))
            ),
        )

    return bind(sort_array(items), find_adjacent_duplicates)


def _repeated_word_count(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text.

    Each trigram is packed into a long for cheap sorting, with its hash in the upper 32 bits and its start
    index in the lower 32. Only trigrams with matching hashes are then compared word for word.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    def to_trigram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *trigram_at(start)).alias("window"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - 3)
    packed_trigrams = transform(
        starts, lambda start: shiftleft(xxhash64(*trigram_at(start)), 32) + start
    )
    candidates = _items_with_duplicate_keys(
        packed_trigrams, lambda packed: shiftright(packed, 32)
    )
    candidates = transform(
        candidates,
        lambda packed: to_trigram_struct(packed.bitwiseAND(0xFFFFFFFF).cast("int")),
    )
    duplicates = _items_with_duplicate_keys(
        candidates, lambda candidate: candidate["window"]
    )
    word_indices = flatten(
        transform(
            duplicates, lambda trigram: sequence(trigram["start"], trigram["start"] + 2)
        )
    )
    return when(size(words) > 3, size(array_distinct(word_indices))).otherwise(0)


def _quality_metrics(text: Column, words: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    values = (
        size(words),
        length(array_join(words, "")),
        regexp_count(text, lit(_SYMBOL)),
        bind(lines, lambda lines: size(lines) - size(array_distinct(lines))),
        _repeated_word_count(words),
    )
    return struct(
        *(value.cast("long").alias(name) for name, value in zip(_METRICS, values))
    )


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def classify_line(line: Column) -> Column:
        return struct(
            line.alias("line"), _first_violated_rule(line, rules).alias("rule")
        )

    def summarize(lines: Column) -> Column:
        def count_violations(rule: str) -> Column:
            return (
                size(F.filter(lines, lambda line: line["rule"] == rule))
                .cast("long")
                .alias(rule)
            )

        valid_lines = F.filter(lines, lambda line: line["rule"].isNull())
        return struct(
            array_join(valid_lines["line"], "\n").alias("text"),
            *map(count_violations, _LINE_RULES),
        )

    return bind(transform(split(text, "\n"), classify_line), summarize)


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean each text line by line and flag the documents that pass as ``kept``. Requires no shuffle.

    A line that violates a rule is removed from ``clean_text`` and counted in ``n_<rule>_lines`` for the
    first rule it violates:

    - navigation: a list of short, delimited items, or a standalone link such as "Back to top";
    - boilerplate: a short legal or technical notice;
    - punctuation: no sentence terminator, or too high a ratio of symbols and runs of ``!`` or ``?``.

    A document is rejected if ``lost_share``, the fraction of characters removed, is too high, or if
    ``base_failed`` is true: the original text has too few words (``n_words``) or too many words in repeated
    trigrams (``n_repeat_words``). ``word_chars``, ``n_symbols`` and ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) are also computed on the original text.

    Null and empty texts get zero counts and an empty ``clean_text``, and are rejected. A value exactly on a
    threshold passes. Only ``text`` is read, so null ids and duplicate rows get no special handling.
    """
    text = text_or_empty()

    def build_output_columns(result: Column) -> dict[str, Column]:
        metrics = result["measures"]
        cleaned = result["cleaned"]
        n_words = metrics["n_words"]
        n_repeat_words = metrics["n_repeat_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeat_words > rules.max_repeat_percent * n_words
        )
        total_chars = length(text).cast("long")
        removed_chars = total_chars - length(cleaned["text"])
        return {
            **{name: metrics[name] for name in _METRICS},
            "base_failed": base_failed,
            "kept": ~base_failed
            & (100 * removed_chars <= rules.max_lost_percent * total_chars),
            "lost_share": removed_chars / greatest(total_chars, lit(1)),
            **{f"n_{rule}_lines": cleaned[rule] for rule in _LINE_RULES},
            "clean_text": cleaned["text"],
        }

    metrics = bind(words_of(text), lambda words: _quality_metrics(text, words))
    return with_computed(
        docs,
        struct(metrics.alias("measures"), _clean_lines(text, rules).alias("cleaned")),
        build_output_columns,
    )
