-- Unrounded indicator percent change against the previous joined row.
SELECT pair_id, period, indicator_pct_change FROM ${unrounded_features}
