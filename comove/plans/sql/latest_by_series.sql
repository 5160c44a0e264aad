-- Each series' latest month, its value and the previous month's.
WITH r AS (
    SELECT series_id, period, value, lag(period) OVER w AS prev_period, lag(value) OVER w AS prev_value,
           row_number() OVER (PARTITION BY series_id ORDER BY period DESC) AS rn
    FROM ${curated_readings}
    WINDOW w AS (PARTITION BY series_id ORDER BY period)
)
SELECT series_id, period, value, prev_period, prev_value,
       round_even((value - prev_value) * 1e4, 0) / 1e4 + 0e0 AS delta
FROM r WHERE rn = 1
