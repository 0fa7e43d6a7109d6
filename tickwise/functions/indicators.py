"""The relative strength index formula used by every RSI operator.

It is computed from one window's totals: ``rs = (gain / periods) / (loss /
periods)`` and ``rsi = 100 - 100 / (1 + rs)``. A zero average loss gives
``rs = 0``. This is neither Wilder's smoothed index nor a close-to-close one:
gains and losses are intra-bar moves (close minus open).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PERIODS = 10


def rsi_value(gain: Column, loss: Column, periods: int = DEFAULT_PERIODS) -> Column:
    """RSI of a gain total and a loss total (doubles).

    When ``1 + rs`` is exactly zero, which a negative loss total can cause,
    the result is negative infinity, as IEEE division gives.
    """
    avg_gain = gain.cast("double") / F.lit(float(periods))
    avg_loss = loss.cast("double") / F.lit(float(periods))
    rs = F.when(avg_loss != 0.0, avg_gain / avg_loss).otherwise(F.lit(0.0))
    denominator = F.lit(1.0) + rs
    return (F.when(denominator == 0.0, F.lit(float("-inf")))
            .otherwise(F.lit(100.0) - F.lit(100.0) / denominator))


def signed_single_loss(loss_magnitude: Column, loss_count: Column) -> Column:
    """Loss total where a lone loss keeps its negative sign.

    A pairwise reducer that takes absolute values of its arguments is never
    called for a key with only one value, so that value stays negative; two
    or more losses give the sum of magnitudes.
    """
    return F.when(loss_count == 1, -loss_magnitude).otherwise(loss_magnitude)
