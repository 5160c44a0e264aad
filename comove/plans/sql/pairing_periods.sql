-- Months available per pairing.
SELECT pair_id, min(period) AS first_period, max(period) AS last_period, count(*) AS n_periods,
       list(strftime(period, '%Y-%m') ORDER BY period) AS periods
FROM ${feature_table} GROUP BY pair_id
