"""Run the operators with production settings on a folder of ``documents``, ``benchmark`` and ``labels`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, octet_length, sha2, size

from tickloom.llm.classifier import train_classifier
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.documents import text_or_empty, words_of
from tickloom.llm.jaccard import group_near_duplicates
from tickloom.llm.language_model import score_documents
from tickloom.llm.mixing import plan_mixture, assign_cyclic_weights
from tickloom.llm.rules import apply_quality_rules
from tickloom.llm.sharding import assign_shards
from tickloom.llm.shingles import SimilarityConfig
from tickloom.llm.substrings import remove_repeated_passages
from tickloom.llm.templates import drop_template_lines
from tickloom.llm.tokens import count_tokens

SHARDS = 24
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _text_byte_length() -> Column:
    return octet_length(text_or_empty()).cast("long")


def plan_word_mixture(docs: DataFrame) -> DataFrame:
    """Plan a mixture with cyclic source weights 3, 1, 2, a budget of 150% of total ``size`` and at most two epochs."""
    return plan_mixture(
        docs, assign_cyclic_weights(docs, [3, 1, 2]), volume=1.5, max_epochs=2
    )


def with_word_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("size", size(words_of(text_or_empty())).cast("long"))


def stratified_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to slots in shards of equal row counts, with a checksum and size to verify written output."""
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    docs = read_table(spark, folder).select(
        "doc_id", "source", (_text_byte_length() + 8).alias("size"), checksum
    )
    balance_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a hash of the remaining text."""
    deduped = remove_repeated_passages(
        read_table(spark, folder).select("doc_id", "text"), window=50
    )
    return deduped.withColumn("kept", words_of(text_or_empty())).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = count_tokens(read_table(spark, folder), TOKENIZER)
    return counts.select(
        "doc_id", _text_byte_length().alias("n_bytes"), "n_tokens", over_limit
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and overlap."""
    contamination = find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        size("leaked_items").alias("n_leaked_items"),
        "overlap",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture."""
    plan = plan_word_mixture(
        with_word_count(read_table(spark, folder)).select("doc_id", "source", "size")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted quality and toxicity probabilities."""
    docs = read_table(spark, folder)
    scored = train_classifier(docs, read_table(spark, folder, "labels")).score(docs)
    return scored.select("doc_id", "keep", "quality_score", "toxic_score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality rules and return each document's metrics, verdict and removed lines."""
    return apply_quality_rules(read_table(spark, folder).select("doc_id", "text")).drop(
        "text", "clean_text"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose template recurs in earlier documents."""
    cleaned = drop_template_lines(read_table(spark, folder).select("doc_id", "text"))
    return cleaned.select(
        "doc_id", "text", size("dropped_lines").cast("long").alias("n_dropped_lines")
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates into connected components, using three-word shingles and a Jaccard threshold of 0.9."""
    components = group_near_duplicates(
        read_table(spark, folder), SimilarityConfig(ngram=3, threshold=0.9)
    )
    return components.select("doc_id", "n_shingles", "component_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on six of seven folds."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 7
    return score_documents(read_table(spark, folder), training=fold != 2)
