-- Start of each series' latest unbroken run of monthly values.
WITH c AS (
    SELECT series_id, period,
           year(period) * 12 + month(period) - row_number() OVER (PARTITION BY series_id ORDER BY period) AS island
    FROM ${curated_readings} WHERE value IS NOT NULL
),
runs AS (SELECT series_id, island, min(period) AS run_start, max(period) AS run_end FROM c GROUP BY ALL),
ids AS (SELECT DISTINCT series_id FROM ${curated_readings})
SELECT i.series_id, r.run_start AS coverage_start, r.run_end AS last_valid
FROM ids i LEFT JOIN (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY run_end DESC) = 1) r
USING (series_id)
