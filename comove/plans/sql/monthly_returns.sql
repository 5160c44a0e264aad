SELECT exchange_code, symbol, period, return_pct FROM ${bar_periods}
