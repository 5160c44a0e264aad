-- The 5 latest feature rows per pairing, rank 1 the oldest of them.
SELECT * EXCLUDE (rn), CAST(row_number() OVER (PARTITION BY pair_id ORDER BY period) AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY period DESC) AS rn FROM ${feature_table})
WHERE rn <= 5
