"""Text column expressions and helpers for joining results back to document rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from tickloom.runtime import materialize

# Rows with the same ID and text are treated as one document.
DOC_KEY = ["doc_id", "text_key"]

# Replaces null IDs with the maximum long value, so they sort last.
NULL_ID_SENTINEL = 2**63 - 1

ResultColumns = Callable[[Column], Mapping[str, Column]]


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def words_of(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\S+"), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` uses it inside the lambda of an array function."""
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_computed(
    docs: DataFrame, value: Column, build_columns: ResultColumns
) -> DataFrame:
    """Add ``build_columns(value)``. The explode stops downstream filters from re-evaluating an expensive ``value``."""
    temp_col = unique_column_name(docs, "computed")
    return (
        docs.withColumn(temp_col, explode_outer(array(value)))
        .withColumns(dict(build_columns(col(temp_col))))
        .drop(temp_col)
    )


def _key_columns() -> list[Column]:
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)),
        xxhash64(text_or_empty()),
    ]


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the document key and text as non-null columns."""
    return docs.select(*_key_columns(), text_or_empty()).toDF(*DOC_KEY, "text")


def hint_shuffle_hash(results: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a table with at most one small row per document.

    The table grows with the corpus, so it is never broadcast. A hash join avoids sorting the document texts.
    """
    return results.hint("shuffle_hash")


def join_results(
    docs: DataFrame, results: DataFrame, build_columns: ResultColumns
) -> DataFrame:
    """Add ``build_columns(result)``, where ``result`` is the document's single row in ``results``, or null if unmatched."""
    join_keys = [unique_column_name(docs, name) for name in DOC_KEY]
    result_col = unique_column_name(docs, "found")
    results = results.select(*DOC_KEY, struct(*results.drop(*DOC_KEY).columns)).toDF(
        *join_keys, result_col
    )
    joined = docs.withColumns(dict(zip(join_keys, _key_columns()))).join(
        hint_shuffle_hash(results), join_keys, "left"
    )
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(
        *join_keys, result_col
    )


def select_distinct_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Deduplicate documents by key and keep those whose key is in ``keys_df``."""
    join_keys = [unique_column_name(docs, name) for name in DOC_KEY]
    distinct_docs = docs.withColumns(
        dict(zip(join_keys, _key_columns()))
    ).dropDuplicates(join_keys)
    return distinct_docs.join(
        hint_shuffle_hash(keys_df.select(*DOC_KEY).toDF(*join_keys)),
        join_keys,
        "left_semi",
    ).drop(*join_keys)


def with_row_id(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add an ID that is unique even across identical rows, and return the DataFrame and the new column's name.

    The result is checkpointed so that task retries cannot assign different IDs.
    """
    row_id_col = unique_column_name(docs, "row")
    return (
        materialize(docs.withColumn(row_id_col, monotonically_increasing_id())),
        row_id_col,
    )
