-- Rows added, removed or changed between the table known at 2026-06-01 and today's.
WITH old AS (SELECT * FROM ${old_features}),
new AS (SELECT * FROM ${new_features})
SELECT coalesce(n.pair_id, o.pair_id) AS pair_id, coalesce(n.period, o.period) AS period,
       CASE WHEN o.pair_id IS NULL THEN 'added' WHEN n.pair_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM old o FULL OUTER JOIN new n ON o.pair_id = n.pair_id AND o.period = n.period
WHERE o.pair_id IS NULL OR n.pair_id IS NULL
   OR o.indicator IS DISTINCT FROM n.indicator OR o.open IS DISTINCT FROM n.open
   OR o.high IS DISTINCT FROM n.high OR o.low IS DISTINCT FROM n.low OR o.close IS DISTINCT FROM n.close
   OR o.avg_close IS DISTINCT FROM n.avg_close OR o.avg_volume IS DISTINCT FROM n.avg_volume
   OR o.return_pct IS DISTINCT FROM n.return_pct OR o.range_pct IS DISTINCT FROM n.range_pct
   OR o.indicator_z IS DISTINCT FROM n.indicator_z OR o.close_z IS DISTINCT FROM n.close_z
   OR o.indicator_pct_change IS DISTINCT FROM n.indicator_pct_change
   OR o.rolling_corr IS DISTINCT FROM n.rolling_corr
