-- Curated daily bars: one row per exchange, normalised symbol and day; the
-- latest delivery wins (remaining fields break exact ties).
WITH normal AS (
    SELECT exchange_code, upper(trim(symbol)) AS symbol, trade_date,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           volume, vendor, received_at
    FROM daily_bars WHERE ${bars_filter}
)
SELECT exchange_code, symbol, trade_date, open, high, low, close, volume, vendor, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY exchange_code, symbol, trade_date
                ORDER BY received_at DESC, vendor DESC NULLS LAST, open DESC NULLS LAST,
                         high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
                         volume DESC NULLS LAST) AS rn
      FROM normal)
WHERE rn = 1
