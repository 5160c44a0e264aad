-- Correlation of indicator change at row t with market return at row t + lag.
WITH f AS (
    SELECT pair_id, indicator_pct_change AS x, return_pct AS y,
           row_number() OVER (PARTITION BY pair_id ORDER BY period) AS t
    FROM ${feature_table}
),
lags AS (SELECT CAST(unnest(generate_series(-6, 6)) AS INTEGER) AS lag),
pairs AS (
    SELECT a.pair_id, l.lag,
           CASE WHEN a.x IS NOT NULL AND b.y IS NOT NULL THEN a.x END AS xm,
           CASE WHEN a.x IS NOT NULL AND b.y IS NOT NULL THEN b.y END AS ym
    FROM f a CROSS JOIN lags l
    LEFT JOIN f b ON b.pair_id = a.pair_id AND b.t = a.t + l.lag
)
SELECT pair_id, lag, count(xm) AS n_pairs,
       CASE WHEN count(xm) >= 6 THEN covar_samp(xm, ym) / nullif(stddev_samp(xm) * stddev_samp(ym), 0) END AS corr
FROM pairs GROUP BY pair_id, lag
