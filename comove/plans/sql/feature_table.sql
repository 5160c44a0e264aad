-- The published feature table: every value rounded half to even at 4 places.
SELECT pair_id, series_id, exchange_code, symbol, period,
       round_even(indicator * 1e4, 0) / 1e4 + 0e0 AS indicator,
       round_even(open * 1e4, 0) / 1e4 + 0e0 AS open,
       round_even(high * 1e4, 0) / 1e4 + 0e0 AS high,
       round_even(low * 1e4, 0) / 1e4 + 0e0 AS low,
       round_even(close * 1e4, 0) / 1e4 + 0e0 AS close,
       round_even(avg_close * 1e4, 0) / 1e4 + 0e0 AS avg_close,
       round_even(avg_volume * 1e4, 0) / 1e4 + 0e0 AS avg_volume,
       round_even(return_pct * 1e4, 0) / 1e4 + 0e0 AS return_pct,
       round_even(range_pct * 1e4, 0) / 1e4 + 0e0 AS range_pct,
       round_even(indicator_z * 1e4, 0) / 1e4 + 0e0 AS indicator_z,
       round_even(close_z * 1e4, 0) / 1e4 + 0e0 AS close_z,
       round_even(indicator_pct_change * 1e4, 0) / 1e4 + 0e0 AS indicator_pct_change,
       round_even(rolling_corr * 1e4, 0) / 1e4 + 0e0 AS rolling_corr
FROM ${unrounded_features}
