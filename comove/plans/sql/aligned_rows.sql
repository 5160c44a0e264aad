-- Joined rows of every pairing, unrounded.
SELECT pair_id, period, indicator, open, high, low, close, avg_close, avg_volume, return_pct, range_pct
FROM ${aligned}
