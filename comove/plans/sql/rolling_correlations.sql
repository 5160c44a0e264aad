-- Unrounded trailing 12-row correlation.
SELECT pair_id, period, rolling_corr FROM ${unrounded_features}
