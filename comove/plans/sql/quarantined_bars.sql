-- Curated bars failing a sanity check, one row per failed check.
WITH b AS (SELECT * FROM ${curated_bars}),
c AS (
    SELECT *, close IS NULL AS close_missing,
           low IS NULL OR low <= 0 AS low_missing_or_not_positive,
           coalesce(high < low, false) AS high_below_low,
           coalesce(open < low OR open > high, false) OR coalesce(close < low OR close > high, false) AS outside_range,
           coalesce(volume < 0, false) AS volume_negative
    FROM b
)
SELECT exchange_code, symbol, trade_date, open, high, low, close, volume, vendor, received_at, 'close_missing' AS reason
FROM c WHERE close_missing
UNION ALL SELECT exchange_code, symbol, trade_date, open, high, low, close, volume, vendor, received_at,
       'low_missing_or_not_positive' FROM c WHERE low_missing_or_not_positive
UNION ALL SELECT exchange_code, symbol, trade_date, open, high, low, close, volume, vendor, received_at,
       'high_below_low' FROM c WHERE high_below_low
UNION ALL SELECT exchange_code, symbol, trade_date, open, high, low, close, volume, vendor, received_at,
       'outside_range' FROM c WHERE outside_range
UNION ALL SELECT exchange_code, symbol, trade_date, open, high, low, close, volume, vendor, received_at,
       'volume_negative' FROM c WHERE volume_negative
