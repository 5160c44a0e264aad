SELECT exchange_code, symbol, period, range_pct FROM ${bar_periods}
