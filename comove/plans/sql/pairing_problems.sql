-- Pairings naming an unknown series or instrument, or never joining a month.
SELECT pair_id, 'unknown_series' AS check_name FROM pairings
WHERE series_id NOT IN (SELECT series_id FROM indicator_series)
UNION ALL
SELECT pair_id, 'unknown_instrument' FROM pairings p
WHERE NOT EXISTS (SELECT 1 FROM instruments i WHERE i.exchange_code = p.exchange_code
                  AND upper(trim(i.symbol)) = upper(trim(p.symbol)))
UNION ALL
SELECT pair_id, 'no_joined_month' FROM pairings WHERE pair_id NOT IN (SELECT pair_id FROM ${aligned})
