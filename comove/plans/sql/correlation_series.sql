SELECT pair_id, period, rolling_corr FROM ${feature_table}
