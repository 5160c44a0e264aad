-- Joined rows: each pairing's readings from the cutoff meet the same month's bar.
SELECT p.pair_id, p.series_id, p.exchange_code, p.symbol, b.period,
       r.value AS indicator, b.open, b.high, b.low, b.close, b.avg_close, b.avg_volume,
       b.return_pct, b.range_pct, b.return_pct_pad,
       CASE WHEN r.value IS NOT NULL AND b.close IS NOT NULL THEN r.value END AS xm,
       CASE WHEN r.value IS NOT NULL AND b.close IS NOT NULL THEN b.close END AS ym
FROM ${pair_cutoffs} p
JOIN ${bar_months_from_cutoff} b
  ON b.exchange_code = p.exchange_code AND b.sym_key = p.sym_key AND b.cutoff = p.cutoff
JOIN ${curated_readings} r ON r.series_id = p.series_id AND r.period = b.period
WHERE b.period >= p.cutoff
