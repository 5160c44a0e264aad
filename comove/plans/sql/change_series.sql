SELECT pair_id, period, return_pct, indicator_pct_change FROM ${feature_table}
