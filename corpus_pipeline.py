"""Pipeline from raw documents to training shards: clean, deduplicate, decontaminate, mix and shard.

Each stage takes the output of the previous stage and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tickloom.llm import plans
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.jaccard import drop_near_duplicates
from tickloom.llm.mixing import explode_copies
from tickloom.llm.rules import apply_quality_rules
from tickloom.llm.sharding import assign_shards
from tickloom.runtime import new_work_folder


def _wrap_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and nest the full row in a ``row`` struct, so operator output cannot overwrite its columns."""
    return docs.select(*columns, struct("*").alias("row"))


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and remove their rejected lines. Null and empty texts are dropped."""
    cleaned_row = col("row").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        cleaned_row = cleaned_row.withField(
            "n_chars", length("clean_text").cast("long")
        )
    return (
        apply_quality_rules(_wrap_row(docs, "text"))
        .filter("kept")
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Texts without words are kept. Null ids are treated as a single id that sorts last.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows contaminated by an item of the benchmark in ``sf_dir``. Null and empty texts are kept."""
    flagged_df = find_contamination(
        _wrap_row(docs, "doc_id", "text"), plans.read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the documents to match the source mixture, emitting zero, one or two copies of each row.

    A null source is treated as a separate source, and a null text has a word count of zero.
    """
    word_counts_df = plans.with_word_count(
        _wrap_row(docs, "doc_id", "source", "text")
    ).drop("text")
    return explode_copies(plans.plan_word_mixture(word_counts_df)).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) to every row, including duplicates. Each shard preserves the mixture."""
    return assign_shards(docs, plans.SHARDS)


STAGES = [
    ("quality_rules", clean),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to a new directory in shared storage."""
    work_dir = new_work_folder(spark, "corpus")
    docs = plans.read_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
