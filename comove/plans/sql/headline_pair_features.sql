-- The single headline comparison: CNFX_MAIN against ^QX500 on XIDX from 1978-01-01.
SELECT period, indicator, open, high, low, close, avg_close, avg_volume, return_pct, range_pct,
       indicator_z, close_z, indicator_pct_change, rolling_corr
FROM ${feature_table}
