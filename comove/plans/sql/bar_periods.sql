-- Calendar-period bars of every instrument (no cutoff), empty periods included,
-- with the return against the previous calendar period.
WITH aggs AS (
    SELECT exchange_code, symbol, CAST(date_trunc('${unit}', trade_date) AS DATE) AS period,
           arg_min(open, trade_date) FILTER (WHERE open IS NOT NULL) AS open,
           max(high) AS high, min(low) AS low,
           arg_max(close, trade_date) FILTER (WHERE close IS NOT NULL) AS close,
           avg(close) AS avg_close, avg(volume) AS avg_volume, count(*) AS n_days
    FROM ${curated_bars} GROUP BY ALL
),
spans AS (SELECT exchange_code, symbol, min(period) AS lo, max(period) AS hi FROM aggs GROUP BY ALL),
calendar AS (
    SELECT exchange_code, symbol,
           CAST(unnest(generate_series(lo, hi, INTERVAL ${step} MONTH)) AS DATE) AS period
    FROM spans
)
SELECT c.exchange_code, c.symbol, c.period,
       CAST(c.period + INTERVAL ${step} MONTH - INTERVAL 1 DAY AS DATE) AS period_end,
       a.open, a.high, a.low, a.close, a.avg_close, a.avg_volume, coalesce(a.n_days, 0) AS n_days,
       (a.close / nullif(lag(a.close) OVER (PARTITION BY c.exchange_code, c.symbol ORDER BY c.period), 0) - 1)
           * 100 AS return_pct,
       (a.high - a.low) / nullif(a.low, 0) * 100 AS range_pct
FROM calendar c LEFT JOIN aggs a USING (exchange_code, symbol, period)
