-- Display text of feature values.
SELECT pair_id, period,
       format('{:.1f}', indicator) AS indicator_text,
       format('{:,.0f}', close) AS close_text,
       format('{:.2f}', rolling_corr) AS corr_text,
       format('{:.1f}', return_pct) || '%' AS return_text,
       format('{:.1f}', indicator_pct_change) || '%' AS pct_change_text
FROM ${feature_table}
