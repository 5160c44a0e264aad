-- Day-by-day comparison of the flattened download with curated XIDX bars.
WITH w AS (SELECT * FROM ${long_index_bars}),
b AS (
    SELECT symbol, trade_date, open, high, low, close, volume FROM ${curated_bars}
    WHERE exchange_code = 'XIDX' AND symbol IN (SELECT DISTINCT symbol FROM w)
      AND trade_date >= (SELECT min(trade_date) FROM w)
),
j AS (
    SELECT coalesce(w.symbol, b.symbol) AS symbol, coalesce(w.trade_date, b.trade_date) AS trade_date,
           w.symbol IS NULL AS bars_only, b.symbol IS NULL AS wide_only,
           CAST(w.open IS DISTINCT FROM b.open AS INTEGER) + CAST(w.high IS DISTINCT FROM b.high AS INTEGER)
           + CAST(w.low IS DISTINCT FROM b.low AS INTEGER) + CAST(w.close IS DISTINCT FROM b.close AS INTEGER)
           + CAST(w.volume IS DISTINCT FROM b.volume AS INTEGER) AS diffs
    FROM w FULL OUTER JOIN b ON w.symbol = b.symbol AND w.trade_date = b.trade_date
)
SELECT symbol, trade_date,
       CASE WHEN wide_only THEN 'wide_only' WHEN bars_only THEN 'bars_only'
            WHEN diffs = 0 THEN 'equal' ELSE 'different' END AS status,
       CAST(CASE WHEN NOT wide_only AND NOT bars_only AND diffs > 0 THEN diffs ELSE 0 END AS INTEGER) AS n_diff_fields
FROM j
