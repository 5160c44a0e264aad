-- Per series, the 10 pairings with the highest latest rolling correlation.
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY period DESC) AS rn
                   FROM ${feature_table}) WHERE rn = 1 AND rolling_corr IS NOT NULL
)
SELECT series_id, rank, pair_id, exchange_code, symbol, period, rolling_corr FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY series_id ORDER BY rolling_corr DESC, pair_id) AS INTEGER) AS rank
    FROM latest)
WHERE rank <= 10
