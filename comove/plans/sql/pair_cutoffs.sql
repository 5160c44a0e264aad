-- Pairings with their effective cutoff and normalised symbol.
SELECT pair_id, series_id, exchange_code, symbol, upper(trim(symbol)) AS sym_key,
       coalesce(since_date, DATE '1978-01-01') AS cutoff
FROM (${pairings})
