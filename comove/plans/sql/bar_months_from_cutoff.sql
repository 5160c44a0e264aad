-- Monthly bars per instrument and cutoff, from bars on or after the cutoff,
-- empty months included; returns (plain and on forward-filled closes) and range.
WITH cuts AS (SELECT DISTINCT exchange_code, sym_key, cutoff FROM ${pair_cutoffs}),
aggs AS (
    SELECT c.exchange_code, c.sym_key, c.cutoff,
           CAST(date_trunc('month', b.trade_date) AS DATE) AS period,
           arg_min(b.open, b.trade_date) FILTER (WHERE b.open IS NOT NULL) AS open,
           max(b.high) AS high, min(b.low) AS low,
           arg_max(b.close, b.trade_date) FILTER (WHERE b.close IS NOT NULL) AS close,
           avg(b.close) AS avg_close, avg(b.volume) AS avg_volume, count(*) AS n_days
    FROM ${curated_bars} b
    JOIN cuts c ON b.exchange_code = c.exchange_code AND b.symbol = c.sym_key AND b.trade_date >= c.cutoff
    GROUP BY ALL
),
spans AS (SELECT exchange_code, sym_key, cutoff, min(period) AS lo, max(period) AS hi FROM aggs GROUP BY ALL),
calendar AS (
    SELECT exchange_code, sym_key, cutoff,
           CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS period
    FROM spans
),
filled AS (
    SELECT k.exchange_code, k.sym_key, k.cutoff, k.period,
           a.open, a.high, a.low, a.close, a.avg_close, a.avg_volume, coalesce(a.n_days, 0) AS n_days,
           last_value(a.close IGNORE NULLS) OVER (PARTITION BY k.exchange_code, k.sym_key, k.cutoff
               ORDER BY k.period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_filled
    FROM calendar k LEFT JOIN aggs a USING (exchange_code, sym_key, cutoff, period)
)
SELECT *,
       (close / nullif(lag(close) OVER w, 0) - 1) * 100 AS return_pct,
       (close_filled / nullif(lag(close_filled) OVER w, 0) - 1) * 100 AS return_pct_pad,
       (high - low) / nullif(low, 0) * 100 AS range_pct
FROM filled
WINDOW w AS (PARTITION BY exchange_code, sym_key, cutoff ORDER BY period)
