"""Broker reports: market share, VWAP benchmarking, heavy hitters and name canonicalization."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lower,
    min_by,
    pandas_udf,
    regexp_replace,
    sha2,
    struct,
    trim,
    try_divide,
    unhex,
    unix_date,
)

from tradeflow.functions.columns import WHITE_SPACE, all_positive, all_not_null
from tradeflow.functions.times import week_start
from tradeflow.market.trades import INSTRUMENT_DAY_KEYS, filter_valid_trades
from tradeflow.operators.components import connected_components
from tradeflow.operators.near_text import find_one_edit_edges
from tradeflow.sources.workspace import materialize


def compute_market_share(trades: DataFrame) -> DataFrame:
    """Compute each broker's weekly volume share, rank and previous week's share per exchange.

    Each spelling counts as a separate broker, so broker cardinality is unbounded and distinct volumes
    are ranked instead. Weekly totals are materialized so the join back on volume sees identical sums.
    """
    market_keys = ["week_start", "exchange"]
    weekly_totals = materialize(
        trades.where(
            all_not_null("exchange", "broker", "timestamp") & all_positive("quantity")
        )
        .groupBy(week_start(col("timestamp")).alias("week_start"), "exchange", "broker")
        .agg(count("*").alias("trades"), F.sum("quantity").alias("volume"))
    )
    volume = col("volume")
    broker_count = count("*")
    market_window = Window.partitionBy(*market_keys)
    cumulative_broker_count = F.sum(broker_count).over(
        market_window.orderBy(volume.desc())
    )
    volume_ranks = weekly_totals.groupBy(*market_keys, "volume").agg(
        (volume / F.sum(volume * broker_count).over(market_window)).alias("share"),
        (cumulative_broker_count - broker_count + 1).cast("int").alias("volume_rank"),
    )
    broker_window = Window.partitionBy("exchange", "broker").orderBy(
        unix_date("week_start")
    )
    return weekly_totals.join(volume_ranks, [*market_keys, "volume"]).select(
        *weekly_totals.columns,
        "share",
        "volume_rank",
        F.max("share").over(broker_window.rangeBetween(-7, -7)).alias("previous_share"),
    )


def compare_price_to_vwap(trades: DataFrame) -> DataFrame:
    """Compare notional per broker and currency with the same volume priced at each day's VWAP.

    A `price_ratio` above 1 means the broker traded at higher prices than the market.
    """
    daily_totals = materialize(
        filter_valid_trades(trades)
        .groupBy(*INSTRUMENT_DAY_KEYS, "broker")
        .agg(
            count("*").alias("trades"),
            F.sum("quantity").alias("volume"),
            F.sum("notional").alias("notional"),
        )
    )
    vwaps = daily_totals.groupBy(*INSTRUMENT_DAY_KEYS).agg(
        (F.sum("notional") / F.sum("volume")).alias("vwap")
    )
    return (
        daily_totals.join(vwaps, list(INSTRUMENT_DAY_KEYS))
        .withColumn("benchmark_notional", col("vwap") * col("volume"))
        .groupBy("broker", "currency")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("trades", "notional", "benchmark_notional")
            )
        )
        .withColumn("price_ratio", try_divide("notional", "benchmark_notional"))
    )


def find_heavy_hitters(trades: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the (broker, symbol) pairs that account for at least `min_share` of all trades.

    Partial aggregation reduces each task's rows to one count per pair. This costs no more than an
    approximate sketch, so `estimated_trades` is an exact count.
    """
    pair_counts = (
        trades.where(all_not_null("broker", "symbol"))
        .groupBy("broker", "symbol")
        .agg(count("*").alias("estimated_trades"))
    )
    total_trades = pair_counts.agg(F.sum("estimated_trades")).scalar()
    with_total = pair_counts.withColumn("total_trades", total_trades)
    return with_total.where(col("estimated_trades") / col("total_trades") >= min_share)


def group_broker_names(trades: DataFrame) -> DataFrame:
    """Map each broker spelling to a canonical name, the most frequent spelling of the same firm.

    Firms are the connected components of normalized names linked by an edit distance of at most 1.
    Blank names are excluded.
    """
    spellings = (
        trades.where(all_not_null("broker"))
        .groupBy("broker")
        .agg(count("*").alias("trades"))
        .withColumn("form", normalize_name(col("broker")))
        # Use a hash as the node id, since names can be thousands of characters long.
        .withColumn("node", unhex(sha2("form", 224)))
    )
    spellings = materialize(spellings).where(col("form") != "")
    edges = find_one_edit_edges(
        spellings.select("node", "form").distinct(), "node", "form"
    )
    with_firm = spellings.join(connected_components(edges), "node", "left").select(
        "broker", "trades", coalesce("component", "node").alias("firm")
    )
    firms = with_firm.groupBy("firm").agg(
        min_by("broker", struct(-col("trades"), "broker")).alias("canonical_broker"),
        count("*").alias("spellings"),
    )
    return with_firm.join(firms, "firm").drop("firm")


def normalize_name(name: Column) -> Column:
    """Normalize a name to Unicode NFC, lowercase it, and collapse and trim whitespace."""

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return trim(regexp_replace(lower(normalize_nfc(name)), f"{WHITE_SPACE}+", " "))
