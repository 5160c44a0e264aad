-- Curated readings of the headline series.
SELECT series_id, period, value FROM ${curated_readings} WHERE series_id = 'CNFX_MAIN'
