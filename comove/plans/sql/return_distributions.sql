-- Per instrument: monthly return statistics and mean monthly range.
SELECT exchange_code, symbol, count(return_pct) AS n_returns, avg(return_pct) AS mean_return,
       stddev_samp(return_pct) AS std_return, min(return_pct) AS min_return, max(return_pct) AS max_return,
       avg(range_pct) AS mean_range_pct
FROM ${bar_periods} GROUP BY ALL
