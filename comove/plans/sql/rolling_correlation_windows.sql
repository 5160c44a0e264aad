-- Trailing correlations for windows 6, 12, 24 and 36 rows.
WITH a AS (SELECT pair_id, period, xm, ym FROM ${aligned})
SELECT pair_id, period, 6 AS window, 3 AS min_pairs,
       CASE WHEN count(xm) OVER (PARTITION BY pair_id ORDER BY period ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) >= 3
       THEN covar_samp(xm, ym) OVER (PARTITION BY pair_id ORDER BY period ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
          / nullif(stddev_samp(xm) OVER (PARTITION BY pair_id ORDER BY period ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
                 * stddev_samp(ym) OVER (PARTITION BY pair_id ORDER BY period ROWS BETWEEN 5 PRECEDING AND CURRENT ROW), 0)
       END AS rolling_corr FROM a
UNION ALL
SELECT pair_id, period, 12, 6,
       CASE WHEN count(xm) OVER (PARTITION BY pair_id ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) >= 6
       THEN covar_samp(xm, ym) OVER (PARTITION BY pair_id ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
          / nullif(stddev_samp(xm) OVER (PARTITION BY pair_id ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
                 * stddev_samp(ym) OVER (PARTITION BY pair_id ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW), 0)
       END FROM a
UNION ALL
SELECT pair_id, period, 24, 12,
       CASE WHEN count(xm) OVER (PARTITION BY pair_id ORDER BY period ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) >= 12
       THEN covar_samp(xm, ym) OVER (PARTITION BY pair_id ORDER BY period ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
          / nullif(stddev_samp(xm) OVER (PARTITION BY pair_id ORDER BY period ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
                 * stddev_samp(ym) OVER (PARTITION BY pair_id ORDER BY period ROWS BETWEEN 23 PRECEDING AND CURRENT ROW), 0)
       END FROM a
UNION ALL
SELECT pair_id, period, 36, 18,
       CASE WHEN count(xm) OVER (PARTITION BY pair_id ORDER BY period ROWS BETWEEN 35 PRECEDING AND CURRENT ROW) >= 18
       THEN covar_samp(xm, ym) OVER (PARTITION BY pair_id ORDER BY period ROWS BETWEEN 35 PRECEDING AND CURRENT ROW)
          / nullif(stddev_samp(xm) OVER (PARTITION BY pair_id ORDER BY period ROWS BETWEEN 35 PRECEDING AND CURRENT ROW)
                 * stddev_samp(ym) OVER (PARTITION BY pair_id ORDER BY period ROWS BETWEEN 35 PRECEDING AND CURRENT ROW), 0)
       END FROM a
