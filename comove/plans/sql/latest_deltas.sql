-- Latest minus previous indicator and percent change per pairing, rounded.
WITH d AS (
    SELECT pair_id, period,
           round_even((indicator - lag(indicator) OVER w) * 1e4, 0) / 1e4 + 0e0 AS indicator_delta,
           round_even((indicator_pct_change - lag(indicator_pct_change) OVER w) * 1e4, 0) / 1e4 + 0e0
               AS pct_change_delta,
           row_number() OVER (PARTITION BY pair_id ORDER BY period DESC) AS rn
    FROM ${feature_table}
    WINDOW w AS (PARTITION BY pair_id ORDER BY period)
)
SELECT pair_id, period, indicator_delta, pct_change_delta FROM d WHERE rn = 1
