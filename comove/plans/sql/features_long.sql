-- The feature table in long form, NULL values kept.
WITH f AS (
    SELECT pair_id, period, indicator, open, high, low, close, avg_close, avg_volume, return_pct, range_pct,
           indicator_z, close_z, indicator_pct_change, rolling_corr
    FROM ${feature_table}
)
SELECT pair_id, period, series, value
FROM f UNPIVOT INCLUDE NULLS (value FOR series IN (indicator, open, high, low, close, avg_close, avg_volume,
                                                   return_pct, range_pct, indicator_z, close_z,
                                                   indicator_pct_change, rolling_corr))
