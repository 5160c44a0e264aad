-- Percent changes on forward-filled close (before the join) and indicator (after).
WITH a AS (
    SELECT pair_id, period, return_pct_pad,
           last_value(indicator IGNORE NULLS) OVER (PARTITION BY pair_id ORDER BY period
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ind_filled
    FROM ${aligned}
)
SELECT pair_id, period, return_pct_pad,
       (ind_filled / nullif(lag(ind_filled) OVER (PARTITION BY pair_id ORDER BY period), 0) - 1) * 100
           AS indicator_pct_change_pad
FROM a
