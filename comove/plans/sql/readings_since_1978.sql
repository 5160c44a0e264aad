-- Curated readings of every series from 1978-01 on, NULL values kept.
SELECT series_id, period, value FROM ${curated_readings} WHERE period >= DATE '1978-01-01'
