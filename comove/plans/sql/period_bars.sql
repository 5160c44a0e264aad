-- Calendar-period bars with the period-over-period return.
SELECT exchange_code, symbol, period, period_end, open, high, low, close, avg_close, avg_volume, n_days, return_pct
FROM ${bar_periods}
