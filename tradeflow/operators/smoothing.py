"""Exponential moving averages (EMA), whose recurrence cannot be expressed as a window function."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number
from pyspark.sql.types import DoubleType, StructField, StructType


def with_ema(
    df: DataFrame, keys: Sequence[str], order_by: str, value_col: str, **weights: float
) -> DataFrame:
    """Add one EMA column per weight w, computed as w * value + (1 - w) * previous EMA.

    Each EMA starts at its key's first value, and values must not be null. A single task processes
    all of a key's rows in batches, so this is intended for series with one row per period.
    """

    def append_ema_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_ema = dict.fromkeys(weights, 0.0)
        for batch in batches:
            # Prepend the previous batch's last EMA to seed any series that continues into this batch.
            series_ids = np.cumsum(np.append(False, batch["_is_first"]))
            for name, weight in weights.items():
                ema = _compute_ema(
                    np.append(last_ema[name], batch[value_col]), series_ids, weight
                )
                last_ema[name] = ema[-1]
                batch = batch.append_column(name, pa.array(ema[1:]))
            yield batch.drop_columns("_is_first")

    is_first = row_number().over(Window.partitionBy(*keys).orderBy(order_by)) == 1
    sorted_df = df.withColumn("_is_first", is_first).sortWithinPartitions(
        *keys, order_by
    )
    ema_fields = [StructField(name, DoubleType()) for name in weights]
    return sorted_df.mapInArrow(
        append_ema_columns, StructType([*df.schema, *ema_fields])
    )


def _compute_ema(values: np.ndarray, series: np.ndarray, weight: float) -> np.ndarray:
    """Compute the EMA per series, propagating infinities and NaN (which pandas skips) to all later rows."""
    ema = (
        pd.Series(values)
        .groupby(series)
        .ewm(alpha=weight, adjust=False)
        .mean()
        .to_numpy()
    )
    non_finite_seen = (
        pd.DataFrame({"up": ~(values < np.inf), "down": ~(values > -np.inf)})
        .groupby(series)
        .cummax()
    )
    pos_inf_or_nan = non_finite_seen["up"]
    neg_inf_or_nan = non_finite_seen["down"]
    return np.select(
        [pos_inf_or_nan & neg_inf_or_nan, pos_inf_or_nan, neg_inf_or_nan],
        [np.nan, np.inf, -np.inf],
        ema,
    )
