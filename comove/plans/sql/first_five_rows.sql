-- The 5 earliest feature rows per pairing.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY period) AS rn FROM ${feature_table})
WHERE rn <= 5
