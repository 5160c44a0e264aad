-- Chart rows of every dashboard view within its effective range.
WITH s AS (SELECT DISTINCT * FROM view_ranges),
grid AS (SELECT DISTINCT dashboard_id, v.view_name FROM s,
         (VALUES ('zscore'), ('correlation'), ('change')) v(view_name)),
r AS (
    SELECT g.dashboard_id, g.view_name,
           CASE WHEN coalesce(gl.sync_all, false) THEN gl.range_start ELSE o.range_start END AS rs,
           CASE WHEN coalesce(gl.sync_all, false) THEN gl.range_end ELSE o.range_end END AS re
    FROM grid g
    LEFT JOIN s o ON o.dashboard_id = g.dashboard_id AND o.view_name = g.view_name
    LEFT JOIN s gl ON gl.dashboard_id = g.dashboard_id AND gl.view_name = 'global'
),
f AS (SELECT * FROM ${feature_table}),
series AS (
    SELECT 'zscore' AS view_name, period, 'indicator_z' AS series, indicator_z AS value FROM f
    UNION ALL SELECT 'zscore', period, 'close_z', close_z FROM f
    UNION ALL SELECT 'correlation', period, 'rolling_corr', rolling_corr FROM f
    UNION ALL SELECT 'change', period, 'return_pct', return_pct FROM f
    UNION ALL SELECT 'change', period, 'indicator_pct_change', indicator_pct_change FROM f
)
SELECT r.dashboard_id, r.view_name, x.period, strftime(x.period, '%Y-%m') AS label, x.series, x.value
FROM r JOIN series x ON x.view_name = r.view_name
WHERE (r.rs IS NULL OR x.period >= r.rs) AND (r.re IS NULL OR x.period <= r.re)
