-- Correlations over each pairing's whole history, of levels and of changes.
WITH m AS (
    SELECT pair_id,
           CASE WHEN indicator IS NOT NULL AND close IS NOT NULL THEN indicator END AS x1,
           CASE WHEN indicator IS NOT NULL AND close IS NOT NULL THEN close END AS y1,
           CASE WHEN indicator_pct_change IS NOT NULL AND return_pct IS NOT NULL THEN indicator_pct_change END AS x2,
           CASE WHEN indicator_pct_change IS NOT NULL AND return_pct IS NOT NULL THEN return_pct END AS y2
    FROM ${feature_table}
)
SELECT pair_id, count(x1) AS n_level_pairs,
       CASE WHEN count(x1) >= 6 THEN covar_samp(x1, y1) / nullif(stddev_samp(x1) * stddev_samp(y1), 0) END AS corr_levels,
       count(x2) AS n_change_pairs,
       CASE WHEN count(x2) >= 6 THEN covar_samp(x2, y2) / nullif(stddev_samp(x2) * stddev_samp(y2), 0) END AS corr_changes
FROM m GROUP BY pair_id
