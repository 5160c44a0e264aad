-- Profile of every series and instrument.
WITH rd AS (SELECT series_id AS series_key, period, value FROM ${curated_readings}),
br AS (SELECT exchange_code || ':' || symbol AS series_key, period, close AS value FROM ${bar_periods}),
alls AS (SELECT 'readings' AS source, * FROM rd UNION ALL SELECT 'bars', * FROM br),
c AS (
    SELECT source, series_key, period,
           year(period) * 12 + month(period) - row_number() OVER (PARTITION BY source, series_key ORDER BY period) AS island
    FROM alls WHERE value IS NOT NULL
),
runs AS (SELECT source, series_key, min(period) AS run_start, max(period) AS run_end FROM c GROUP BY source, series_key, island),
latest AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY source, series_key ORDER BY run_end DESC) = 1)
SELECT a.source, a.series_key, count(*) AS n_rows, count(*) FILTER (WHERE a.value IS NULL) AS n_null,
       min(a.period) AS first_period, max(a.period) AS last_period, any_value(l.run_start) AS coverage_start
FROM alls a LEFT JOIN latest l USING (source, series_key)
GROUP BY a.source, a.series_key
