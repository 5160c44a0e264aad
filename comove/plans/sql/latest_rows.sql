-- The latest feature row per pairing.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY period DESC) AS rn FROM ${feature_table})
WHERE rn = 1
