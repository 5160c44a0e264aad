-- Curated readings: one row per series and month; the latest release wins.
WITH releases AS (
    SELECT DISTINCT series_id, CAST(date_trunc('month', obs_date) AS DATE) AS period, obs_date,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, released_at
    FROM indicator_readings WHERE ${readings_filter}
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, period
              ORDER BY released_at DESC, obs_date DESC, value DESC NULLS LAST) AS rn
    FROM releases
),
counts AS (
    SELECT series_id, period, min(released_at) AS first_released_at,
           count(DISTINCT released_at) AS n_releases
    FROM releases GROUP BY series_id, period
)
SELECT r.series_id, r.period, r.value, r.released_at, c.first_released_at, c.n_releases
FROM ranked r JOIN counts c USING (series_id, period)
WHERE r.rn = 1
