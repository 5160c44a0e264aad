-- Monthly bars of every instrument with all measures (callers pick columns).
SELECT * FROM ${bar_periods}
