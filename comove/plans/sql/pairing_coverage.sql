-- Per pairing: months on each side from the cutoff and months surviving the join.
WITH p AS (SELECT * FROM ${pair_cutoffs}),
bm AS (SELECT exchange_code, sym_key, cutoff, count(*) AS n FROM ${bar_months_from_cutoff} GROUP BY ALL),
rm AS (
    SELECT p.pair_id, count(r.period) AS n FROM p
    LEFT JOIN ${curated_readings} r ON r.series_id = p.series_id AND r.period >= p.cutoff GROUP BY p.pair_id
),
j AS (SELECT pair_id, count(*) AS n, min(period) AS first_joined, max(period) AS last_joined FROM ${aligned} GROUP BY ALL)
SELECT p.pair_id, coalesce(rm.n, 0) AS n_reading_months, coalesce(bm.n, 0) AS n_bar_months,
       coalesce(j.n, 0) AS n_joined, coalesce(rm.n, 0) - coalesce(j.n, 0) AS n_readings_only,
       coalesce(bm.n, 0) - coalesce(j.n, 0) AS n_bars_only, j.first_joined, j.last_joined
FROM p LEFT JOIN rm USING (pair_id)
LEFT JOIN bm ON bm.exchange_code = p.exchange_code AND bm.sym_key = p.sym_key AND bm.cutoff = p.cutoff
LEFT JOIN j USING (pair_id)
