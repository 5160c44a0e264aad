-- Missing values per pairing and feature column.
UNPIVOT (
    SELECT pair_id,
           count(*) FILTER (WHERE indicator IS NULL) AS indicator,
           count(*) FILTER (WHERE open IS NULL) AS open,
           count(*) FILTER (WHERE high IS NULL) AS high,
           count(*) FILTER (WHERE low IS NULL) AS low,
           count(*) FILTER (WHERE close IS NULL) AS close,
           count(*) FILTER (WHERE avg_close IS NULL) AS avg_close,
           count(*) FILTER (WHERE avg_volume IS NULL) AS avg_volume,
           count(*) FILTER (WHERE return_pct IS NULL) AS return_pct,
           count(*) FILTER (WHERE range_pct IS NULL) AS range_pct,
           count(*) FILTER (WHERE indicator_z IS NULL) AS indicator_z,
           count(*) FILTER (WHERE close_z IS NULL) AS close_z,
           count(*) FILTER (WHERE indicator_pct_change IS NULL) AS indicator_pct_change,
           count(*) FILTER (WHERE rolling_corr IS NULL) AS rolling_corr
    FROM ${feature_table} GROUP BY pair_id)
ON indicator, open, high, low, close, avg_close, avg_volume, return_pct, range_pct,
   indicator_z, close_z, indicator_pct_change, rolling_corr
INTO NAME "column" VALUE n_null
