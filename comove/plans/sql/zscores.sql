-- Unrounded z-scores per pairing and month.
SELECT pair_id, period, indicator_z, close_z FROM ${unrounded_features}
