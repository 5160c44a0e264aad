-- Instrument days delivered more than once.
WITH n AS (
    SELECT exchange_code, upper(trim(symbol)) AS symbol, trade_date,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           volume, vendor, received_at
    FROM daily_bars
)
SELECT exchange_code, symbol, trade_date, count(*) AS n_rows,
       count(DISTINCT (open, high, low, close, volume, vendor, received_at)) AS n_distinct,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT (open, high, low, close, volume)) > 1 AS values_changed
FROM n GROUP BY exchange_code, symbol, trade_date HAVING count(*) > 1
