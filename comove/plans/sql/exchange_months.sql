-- Per exchange and month with bars: instruments, bars, volume, mean return.
WITH b AS (
    SELECT exchange_code, CAST(date_trunc('month', trade_date) AS DATE) AS period,
           count(DISTINCT symbol) AS n_instruments, count(*) AS n_bars, sum(volume) AS total_volume
    FROM ${curated_bars} GROUP BY ALL
),
r AS (
    SELECT exchange_code, period, count(return_pct) AS n_returns, avg(return_pct) AS mean_return_pct
    FROM ${bar_periods} WHERE n_days > 0 GROUP BY ALL
)
SELECT b.exchange_code, b.period, b.n_instruments, b.n_bars, CAST(b.total_volume AS BIGINT) AS total_volume,
       coalesce(r.n_returns, 0) AS n_returns, r.mean_return_pct
FROM b LEFT JOIN r USING (exchange_code, period)
