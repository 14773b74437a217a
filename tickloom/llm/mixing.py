"""Mix data sources to target weights using capped water-filling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.documents import hint_shuffle_hash, with_row_id
from tickloom.llm.ordering import join_null_safe, with_rank, with_exclusive_prefix_sum
from tickloom.llm.scratch import ScratchSpace


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to the sources, sorted by code point with nulls last."""
    with ScratchSpace(docs.sparkSession, "weights") as scratch:
        sources = with_rank(
            docs.select(col("source").cast("string")).distinct(),
            "rank",
            ["source"],
            scratch,
        )
        weight = lit([float(weight) for weight in pattern])[
            (col("rank") % len(pattern)).cast("int")
        ]
        return scratch.result(sources.select("source", weight.alias("weight")))


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate ``budget`` across rows with ``source_size`` and ``weight`` columns, adding a ``target`` column.

    The water level (target per unit of weight) rises as the excess from capped sources is redistributed, until
    no further source reaches its cap. If all sources are capped, the remaining budget is left unallocated.
    """
    weight = col("weight")
    capacity = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        capped_total, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_total or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(weight * level, capacity))
        level = next_level


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 4,
    seed: int = 0,
    size: str = "size",
) -> DataFrame:
    """Add ``source_size``, the source's ``target`` and the number of ``copies`` of each row in the mixture.

    ``weights`` has ``source`` and ``weight`` columns. The total budget is ``volume`` times the sum of the
    ``size`` column, and each source is capped at ``max_epochs`` times its own size. Every row is included once
    per full epoch. The final partial epoch samples whole rows in a seeded order and stops as close to the
    target as possible, which is within half the size of one row.

    A null source is treated as a separate source. A missing, null or negative weight or size counts as 0, and
    multiple weights for a source are summed. Rows with null or duplicate IDs get no special handling; ties on
    source, ID and size are broken arbitrarily when assigning the last copy.
    """
    if volume < 0 or max_epochs < 0:
        raise ValueError("volume and max_epochs must not be negative")
    docs, row_id_col = with_row_id(docs)
    source = col("source").cast("string").alias("source")
    weights = weights.groupBy(source).agg(
        F.sum(greatest("weight", lit(0.0))).alias("weight")
    )
    with ScratchSpace(docs.sparkSession, "mixing") as scratch:
        doc_sizes = scratch.table(
            docs.select(
                row_id_col,
                "doc_id",
                source,
                greatest(size, lit(0)).cast("long").alias("size"),
            )
        )
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        sources = scratch.table(
            join_null_safe(source_sizes, weights, ["source"], "left").fillna(
                {"weight": 0}
            )
        )
        budget = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)

        hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), "doc_id"))
        prefix_sums = with_exclusive_prefix_sum(
            hashed,
            "ahead",
            col("size"),
            ["draw", "doc_id", "size", row_id_col],
            scratch,
            ["source"],
        )
        prefix_sums = join_null_safe(
            prefix_sums, allocate_targets(sources, budget, max_epochs), ["source"]
        )
        full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        in_partial_epoch = col("ahead") + col("size") / 2 < col(
            "target"
        ) - full_epochs * col("source_size")
        copies = (full_epochs + in_partial_epoch.cast("long")).alias("copies")
        plan = scratch.result(
            prefix_sums.select(row_id_col, "source_size", "target", copies)
        )
    return (
        docs.drop("source_size", "target", "copies")
        .join(hint_shuffle_hash(plan), row_id_col)
        .drop(row_id_col)
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Build the mixture by repeating each row ``copies`` times, adding a zero-based ``epoch`` column."""
    epochs = sequence(lit(0), col("copies") - 1)
    return plan.filter(col("copies") > 0).withColumn("epoch", explode(epochs))
