"""Ranks and running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from tickloom.llm.scratch import ScratchSpace


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    right_aliases = {key: f"other_{key}" for key in join_keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order_by: Sequence[str],
    scratch: ScratchSpace,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``weight`` over the preceding rows in each group, sorted by ``order_by`` with nulls last.

    Range partitioning splits a large group across partitions that are summed in parallel. Only a group that
    crosses a partition boundary needs an offset, so the broadcast holds at most one row per partition.
    """
    sort_cols = [col(column).asc_nulls_last() for column in order_by]
    local_window = (
        Window.partitionBy("piece", *by)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = df.repartitionByRange(*by, *sort_cols).withColumn(
        "piece", spark_partition_id()
    )
    partitioned = scratch.table(
        partitioned.withColumn(output_col, F.sum(weight).over(local_window) - weight)
    )

    partition_totals = partitioned.groupBy("piece", *by).agg(
        F.sum(weight).alias("total")
    )
    offset = F.sum("total").over(Window.partitionBy(*by).orderBy("piece")) - col(
        "total"
    )
    offsets = partition_totals.select("piece", *by, offset.alias("carry")).filter(
        col("carry") != 0
    )
    joined = join_null_safe(partitioned, broadcast(offsets), ["piece", *by], "left")
    return joined.withColumn(
        output_col, col(output_col) + coalesce("carry", lit(0))
    ).drop("piece", "carry")


def with_rank(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    scratch: ScratchSpace,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number within each group."""
    return with_exclusive_prefix_sum(df, output_col, lit(1), order_by, scratch, by)
