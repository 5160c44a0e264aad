-- Effective month range of every dashboard chart view.
WITH s AS (SELECT DISTINCT * FROM view_ranges),
f AS (SELECT min(period) AS first_p, max(period) AS last_p FROM ${feature_table}),
grid AS (SELECT DISTINCT dashboard_id, v.view_name FROM s,
         (VALUES ('zscore'), ('correlation'), ('change')) v(view_name)),
r AS (
    SELECT g.dashboard_id, g.view_name,
           CASE WHEN coalesce(gl.sync_all, false) THEN gl.range_start ELSE o.range_start END AS rs,
           CASE WHEN coalesce(gl.sync_all, false) THEN gl.range_end ELSE o.range_end END AS re
    FROM grid g
    LEFT JOIN s o ON o.dashboard_id = g.dashboard_id AND o.view_name = g.view_name
    LEFT JOIN s gl ON gl.dashboard_id = g.dashboard_id AND gl.view_name = 'global'
)
SELECT dashboard_id, view_name, coalesce(rs, f.first_p) AS range_start, coalesce(re, f.last_p) AS range_end,
       coalesce(rs, f.first_p) > coalesce(re, f.last_p) AS is_empty
FROM r, f
