-- Series whose latest valid month is more than 2 months before 2026-06.
WITH lv AS (SELECT series_id, max(period) AS last_valid FROM ${curated_readings} WHERE value IS NOT NULL GROUP BY ALL)
SELECT s.series_id, lv.last_valid,
       CAST((2026 - year(lv.last_valid)) * 12 + 6 - month(lv.last_valid) AS INTEGER) AS age_months,
       lv.last_valid IS NULL OR (2026 - year(lv.last_valid)) * 12 + 6 - month(lv.last_valid) > 2 AS is_stale
FROM indicator_series s LEFT JOIN lv USING (series_id)
