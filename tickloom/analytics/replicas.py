"""Reconcile the local tick store with a remote one and preview the effect of a sync."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_subtract,
    when,
    zeroifnull,
)

from tickloom.functions.clock import NEW_YORK, local_date
from tickloom.operators.days import requested_days, review_requests, selected_spans
from tickloom.operators.gaps import (
    GAP_BOUND_COLUMNS,
    MAX_PAUSE_MS,
    find_gaps,
    ticks_in_gaps,
)
from tickloom.operators.series import merge_intervals
from tickloom.operators.ticks import filter_new_ticks, dated
from tickloom.runtime import broadcast_if_small, materialize
from tickloom.schemas import TICK_JOIN_KEY, TICK_KEY


def reconcile(local: DataFrame, remote: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Count local-only keys, remote-only keys, price matches and price mismatches per market and day."""

    def tag_source(ticks: DataFrame, name: str) -> DataFrame:
        return dated(ticks).select(
            *TICK_KEY,
            col("price").alias(f"{name}_price"),
            lit(True).alias(f"in_{name}"),
        )

    in_both = col("in_local") & col("in_remote")
    prices_match = col("local_price").eqNullSafe(col("remote_price"))
    return (
        tag_source(local, "local")
        .join(tag_source(remote, "remote"), TICK_JOIN_KEY, "full")
        .groupBy("market_id", local_date("time_raw", zone).alias("local_date"))
        .agg(
            count_if(col("in_remote").isNull()).alias("only_local"),
            count_if(col("in_local").isNull()).alias("only_remote"),
            count_if(in_both & prices_match).alias("same_price"),
            count_if(in_both & ~prices_match).alias("other_price"),
            F.max(F.abs(col("local_price") - col("remote_price"))).alias(
                "max_difference"
            ),
        )
    )


def plan_sync_days(
    local: DataFrame, remote: DataFrame, zone: str = NEW_YORK
) -> DataFrame:
    """Return each market's date ranges with remote ticks missing locally, formatted as sync selections."""
    missing_days = (
        filter_new_ticks(dated(remote), local)
        .groupBy("market_id", local_date("time_raw", zone).alias("first_day"))
        .agg(count("*").alias("missing_ticks"))
        .withColumn("last_day", col("first_day"))
    )
    range_bounds = array_distinct(array("first_day", "last_day")).cast("array<string>")
    return merge_intervals(
        missing_days, "first_day", "last_day", 1, sums=["missing_ticks"]
    ).withColumn("days_input", array_join(range_bounds, ":"))


def preview_requests(
    requests: DataFrame,
    markets: DataFrame,
    local: DataFrame,
    remote: DataFrame,
    zone: str = NEW_YORK,
) -> DataFrame:
    """Count the ticks each sync request would fetch and insert per listed market, if run in ``request_id`` order.

    Ticks are aggregated once per market and day; requests are joined only to those counts.
    """
    reviewed_requests = materialize(review_requests(requests, zone))
    is_requested = selected_spans(reviewed_requests, zone).holds()
    stored_keys = local.filter(is_requested).select(
        *TICK_KEY, lit(True).alias("stored")
    )
    daily_counts = materialize(
        remote.filter(is_requested)
        .join(stored_keys, TICK_JOIN_KEY, "left")
        .groupBy("market_id", local_date("time_raw", zone).alias("local_date"))
        .agg(
            count("*").alias("ticks"), count_if(col("stored").isNull()).alias("missing")
        )
    )

    request_dates = requested_days(
        reviewed_requests, daily_counts.select("local_date").distinct()
    )
    first_request_per_day = request_dates.groupBy("local_date").agg(
        F.min("request_id").alias("first_asker")
    )
    transfers = request_dates.join(
        daily_counts.join(first_request_per_day, "local_date"), "local_date"
    ).withColumn("new", when(col("request_id") == col("first_asker"), col("missing")))
    # The report has one row per request and market, so this cross join is no larger than the output.
    report_rows = reviewed_requests.select(
        "request_id", col("reason").isNull().alias("valid")
    ).join(broadcast_if_small(markets.select("market_id")))
    return (
        report_rows.unionByName(transfers, allowMissingColumns=True)
        .groupBy("request_id", "market_id")
        .agg(
            F.max("valid").alias("valid"),
            zeroifnull(F.sum("ticks")).alias("fetched"),
            zeroifnull(F.sum("new")).alias("inserted"),
        )
        .filter(col("valid").isNotNull())
    )


def find_outages(
    local: DataFrame, remote: DataFrame, max_pause_ms: int = MAX_PAUSE_MS
) -> DataFrame:
    """Find store-wide gaps in the local ticks, and count the remote ticks and markets within each gap."""
    gaps = materialize(find_gaps(local, max_pause_ms, keys=()))
    remote_counts = (
        ticks_in_gaps(remote.select(*TICK_KEY), gaps, max_pause_ms, keys=())
        .groupBy(*GAP_BOUND_COLUMNS)
        .agg(count("*").alias("ticks"), count_distinct("market_id").alias("markets"))
    )
    return gaps.join(remote_counts, GAP_BOUND_COLUMNS, "left").select(
        *GAP_BOUND_COLUMNS,
        try_subtract("first_after_ms", "last_before_ms").alias("silent_ms"),
        zeroifnull("ticks").alias("remote_count"),
        zeroifnull("markets").alias("remote_markets"),
    )
