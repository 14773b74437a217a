"""Assign documents to training shards using proportional stratified interleaving."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from tickloom.llm.documents import hint_shuffle_hash, with_row_id
from tickloom.llm.ordering import join_null_safe, with_rank
from tickloom.llm.scratch import ScratchSpace


def _interleave(df: DataFrame, seed: int, scratch: ScratchSpace) -> DataFrame:
    """Assign each row a global ``position`` so that any contiguous range represents the sources proportionally."""
    with_copy_index = with_rank(df, "copy", ["source", "row"], scratch, by=["doc_id"])
    with_sort_key = with_copy_index.withColumn(
        "draw", xxhash64(lit(seed), "doc_id", "copy")
    )
    ranked = with_rank(
        with_sort_key, "rank", ["draw", "doc_id", "copy"], scratch, by=["source"]
    )
    with_counts = join_null_safe(
        ranked, scratch.table(df.groupBy("source").count()), ["source"]
    )
    fractional_ranks = with_counts.select(
        "row", "source", ((col("rank") + 0.5) / col("count")).alias("fraction")
    )
    return with_rank(fractional_ranks, "position", ["fraction", "source"], scratch)


def assign_shards(
    docs: DataFrame, shards: int, seed: int = 0, source: str = "source"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive index within the shard. Both are zero-based.

    Each source is randomly permuted using the seed, its rows are spaced evenly between 0 and 1, and the
    merged order is split into equal ranges. Shard sizes differ by at most one row, and each shard roughly
    preserves the source proportions. The result depends on the ids, sources and seed, not on input order
    or partitioning.

    Null sources form their own stratum, and null ids are treated like any other id. Ties in fractional rank
    are broken by source. Rows with duplicate ids are permuted independently so that the epochs of a mixture
    do not cluster together; the relative order of these rows is undefined. If there are fewer rows than
    shards, some shards are empty. The text is not used.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    docs, row_id_col = with_row_id(docs)
    with ScratchSpace(docs.sparkSession, "sharding") as scratch:
        row_keys = scratch.table(
            docs.select(row_id_col, "doc_id", col(source).cast("string")).toDF(
                "row", "doc_id", "source"
            )
        )
        total = max(row_keys.count(), 1)
        sharded = _interleave(row_keys, seed, scratch).withColumn(
            "shard", expr(f"position * {shards} div {total}")
        )
        slot = expr(f"position - (shard * {total} + {shards - 1}) div {shards}")
        assignments = scratch.result(
            sharded.select("row", col("shard").cast("int"), slot).toDF(
                row_id_col, "shard", "slot"
            )
        )
    return (
        docs.drop("shard", "slot")
        .join(hint_shuffle_hash(assignments), row_id_col)
        .drop(row_id_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Reading a shard's files by name gives slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
