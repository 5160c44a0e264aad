-- Headline figures of each pairing's latest month.
WITH d AS (
    SELECT *,
           round_even((indicator - lag(indicator) OVER w) * 1e4, 0) / 1e4 + 0e0 AS indicator_delta,
           round_even((indicator_pct_change - lag(indicator_pct_change) OVER w) * 1e4, 0) / 1e4 + 0e0
               AS pct_change_delta,
           row_number() OVER (PARTITION BY pair_id ORDER BY period DESC) AS rn
    FROM ${feature_table}
    WINDOW w AS (PARTITION BY pair_id ORDER BY period)
)
SELECT pair_id, period, indicator, indicator_delta, close, return_pct, rolling_corr, indicator_pct_change,
       pct_change_delta,
       format('{:.1f}', indicator) AS indicator_text,
       format('{:.1f}', indicator_delta) || ' vs last month' AS delta_text,
       format('{:,.0f}', close) AS close_text,
       format('{:.1f}', return_pct) || '% this month' AS return_text,
       format('{:.2f}', rolling_corr) AS corr_text,
       format('{:.1f}', indicator_pct_change) || '%' AS pct_change_text,
       format('{:.1f}', pct_change_delta) || ' vs last month' AS pct_delta_text
FROM d WHERE rn = 1
