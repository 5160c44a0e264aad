-- Months where the rolling correlation changes sign against the previous known value.
WITH k AS (
    SELECT pair_id, period, rolling_corr,
           lag(period) OVER w AS prev_period, lag(rolling_corr) OVER w AS prev_corr
    FROM ${feature_table} WHERE rolling_corr IS NOT NULL AND rolling_corr <> 0
    WINDOW w AS (PARTITION BY pair_id ORDER BY period)
)
SELECT pair_id, period, rolling_corr, prev_period, prev_corr,
       CASE WHEN rolling_corr < 0 THEN 'to_negative' ELSE 'to_positive' END AS direction
FROM k WHERE prev_corr IS NOT NULL AND sign(rolling_corr) <> sign(prev_corr)
