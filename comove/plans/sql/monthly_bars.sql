-- Monthly bars of every instrument, empty months included.
SELECT exchange_code, symbol, period, period_end, open, high, low, close, avg_close, avg_volume, n_days
FROM ${bar_periods}
