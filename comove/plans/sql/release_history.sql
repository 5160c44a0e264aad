-- Months published more than once: first and latest value and the revision.
WITH r AS (
    SELECT DISTINCT series_id, CAST(date_trunc('month', obs_date) AS DATE) AS period, obs_date,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, released_at
    FROM indicator_readings
),
f AS (
    SELECT series_id, period, count(DISTINCT released_at) AS n_releases,
           arg_min({'v': value}, (released_at, obs_date, value)).v AS first_value, min(released_at) AS first_released_at,
           arg_max({'v': value}, (released_at, obs_date, value)).v AS latest_value, max(released_at) AS latest_released_at
    FROM r GROUP BY ALL
)
SELECT series_id, period, n_releases, first_value, first_released_at, latest_value, latest_released_at,
       round_even((latest_value - first_value) * 1e4, 0) / 1e4 + 0e0 AS revision
FROM f WHERE n_releases >= 2
