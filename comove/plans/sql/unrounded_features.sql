-- Aligned rows with z-scores, indicator percent change and rolling correlation.
SELECT *,
       (indicator - avg(indicator) OVER whole) / nullif(stddev_samp(indicator) OVER whole, 0) AS indicator_z,
       (close - avg(close) OVER whole) / nullif(stddev_samp(close) OVER whole, 0) AS close_z,
       (indicator / nullif(lag(indicator) OVER ord, 0) - 1) * 100 AS indicator_pct_change,
       CASE WHEN count(xm) OVER trail >= 6 THEN
           covar_samp(xm, ym) OVER trail / nullif(stddev_samp(xm) OVER trail * stddev_samp(ym) OVER trail, 0)
       END AS rolling_corr
FROM ${aligned}
WINDOW whole AS (PARTITION BY pair_id),
       ord AS (PARTITION BY pair_id ORDER BY period),
       trail AS (PARTITION BY pair_id ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
