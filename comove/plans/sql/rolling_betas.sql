-- Trailing 12-row beta of market return on indicator percent change.
WITH m AS (
    SELECT pair_id, period,
           CASE WHEN indicator_pct_change IS NOT NULL AND return_pct IS NOT NULL THEN indicator_pct_change END AS x,
           CASE WHEN indicator_pct_change IS NOT NULL AND return_pct IS NOT NULL THEN return_pct END AS y
    FROM ${feature_table}
)
SELECT pair_id, period, count(x) OVER w AS n_pairs,
       CASE WHEN count(x) OVER w >= 6 THEN covar_samp(y, x) OVER w / nullif(var_samp(x) OVER w, 0) END AS beta
FROM m
WINDOW w AS (PARTITION BY pair_id ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
