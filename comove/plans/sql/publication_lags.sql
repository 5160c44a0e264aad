-- Per series: days from month end to first publication.
WITH f AS (
    SELECT series_id, CAST(date_trunc('month', obs_date) AS DATE) AS period, min(released_at) AS first_release
    FROM indicator_readings GROUP BY ALL
),
l AS (SELECT series_id, date_diff('day', last_day(period), CAST(first_release AS DATE)) AS lag_days FROM f)
SELECT series_id, count(*) AS n_months, CAST(min(lag_days) AS INTEGER) AS min_lag,
       CAST(median(lag_days) AS DOUBLE) AS median_lag, CAST(max(lag_days) AS INTEGER) AS max_lag,
       count(*) FILTER (WHERE lag_days > 60) AS n_late
FROM l GROUP BY ALL
