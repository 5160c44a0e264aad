-- Per instrument: months, empty months, months without close, longest empty run.
WITH m AS (
    SELECT exchange_code, symbol, period, n_days, close,
           year(period) * 12 + month(period)
             - row_number() OVER (PARTITION BY exchange_code, symbol, n_days = 0 ORDER BY period) AS island
    FROM ${bar_periods}
),
runs AS (SELECT exchange_code, symbol, island, count(*) AS len FROM m WHERE n_days = 0 GROUP BY ALL)
SELECT m.exchange_code, m.symbol, count(*) AS n_months, count(*) FILTER (WHERE n_days = 0) AS n_empty,
       count(*) FILTER (WHERE close IS NULL) AS n_null_close,
       coalesce((SELECT max(len) FROM runs r WHERE r.exchange_code = m.exchange_code AND r.symbol = m.symbol), 0)
           AS longest_gap,
       min(period) FILTER (WHERE n_days = 0) AS first_gap
FROM m GROUP BY m.exchange_code, m.symbol
