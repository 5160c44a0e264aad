-- Least squares of market return on indicator percent change per pairing.
WITH m AS (
    SELECT pair_id,
           CASE WHEN indicator_pct_change IS NOT NULL AND return_pct IS NOT NULL THEN indicator_pct_change END AS x,
           CASE WHEN indicator_pct_change IS NOT NULL AND return_pct IS NOT NULL THEN return_pct END AS y
    FROM ${feature_table}
),
s AS (SELECT pair_id, count(x) AS n, covar_samp(x, y) AS cxy, var_samp(x) AS vx, var_samp(y) AS vy,
             avg(x) AS mx, avg(y) AS my FROM m GROUP BY pair_id)
SELECT pair_id, n,
       CASE WHEN n >= 12 AND vx <> 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 12 AND vx <> 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n >= 12 AND vx <> 0 THEN cxy * cxy / nullif(vx * vy, 0) END AS r2
FROM s
