-- Months at least two deviations from the pairing's mean.
SELECT pair_id, period, indicator_z, close_z,
       coalesce(abs(indicator_z) >= 2, false) AS indicator_extreme,
       coalesce(abs(close_z) >= 2, false) AS close_extreme
FROM ${feature_table}
WHERE abs(indicator_z) >= 2 OR abs(close_z) >= 2
