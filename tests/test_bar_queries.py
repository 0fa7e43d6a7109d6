"""Bar queries against DuckDB reference SQL on the landed tables."""

import pytest

from tests.compare import assert_same, duck
from tickwise.plans import bar_queries as q

CASES = [
    ("moving_average", ["window_start", "symbol"]),
    ("tumbling_moving_average", ["window_start", "symbol"]),
    ("symbol_moving_average", ["window_start"]),
    ("average_profit", ["window_start", "symbol"]),
    ("top_profit", ["window_start"]),
    ("window_gains", ["window_start", "symbol"]),
    ("window_losses", ["window_start", "symbol"]),
    ("window_losses_compat", ["window_start", "symbol"]),
    ("gain_loss_join", ["window_start", "symbol"]),
    ("rsi", ["window_start", "symbol"]),
    ("rsi_compat", ["window_start", "symbol"]),
    ("rsi_long_windows", ["window_start", "symbol"]),
    ("symbol_rsi", ["window_start"]),
    ("window_indicators", ["window_start", "symbol"]),
    ("top_profit_with_indicators", ["window_start"]),
    ("window_quote_count", ["window_start"]),
    ("window_volume_total", ["window_start"]),
    ("symbol_mean_close", ["symbol"]),
    ("symbol_gain_loss_totals", ["symbol"]),
    ("symbol_filter", None),
    ("bar_profit", None),
    ("gain_bars", None),
    ("loss_bars", None),
    ("formatted_profit", None),
    ("window_reduce_max", ["window_start"]),
    ("bar_arrival_lag", ["symbol", "day"]),
]


@pytest.mark.parametrize("name,key", CASES)
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder_name, name, key):
    folder = request.getfixturevalue(folder_name)
    expected = duck(folder, getattr(q, f"{name.upper()}_SQL"))
    assert_same(getattr(q, name)(spark, folder), expected, key)
