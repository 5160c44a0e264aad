-- Row and column counts of the raw inputs and of the feature table.
SELECT 'daily_bars' AS table_name, count(*) AS n_rows, 10 AS n_columns,
       ['symbol', 'exchange_code', 'trade_date', 'open', 'high', 'low', 'close', 'volume', 'vendor',
        'received_at'] AS column_names FROM daily_bars
UNION ALL
SELECT 'indicator_readings', count(*), 6,
       ['series_id', 'obs_date', 'value', 'released_at', 'status', 'note'] FROM indicator_readings
UNION ALL
SELECT 'pairings', count(*), 6,
       ['pair_id', 'series_id', 'exchange_code', 'symbol', 'since_date', 'created_at'] FROM pairings
UNION ALL
SELECT 'features', count(*), 18,
       ['pair_id', 'series_id', 'exchange_code', 'symbol', 'period', 'indicator', 'open', 'high', 'low',
        'close', 'avg_close', 'avg_volume', 'return_pct', 'range_pct', 'indicator_z', 'close_z',
        'indicator_pct_change', 'rolling_corr'] FROM ${feature_table}
