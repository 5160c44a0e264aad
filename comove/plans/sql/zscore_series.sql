SELECT pair_id, period, indicator_z, close_z FROM ${feature_table}
