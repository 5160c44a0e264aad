-- Feature rows as published in CSV: period as yyyy-MM text.
SELECT strftime(period, '%Y-%m') AS period, pair_id, indicator, open, high, low, close, avg_close,
       avg_volume, return_pct, range_pct, indicator_z, close_z, indicator_pct_change, rolling_corr
FROM ${feature_table}
