-- Curated daily bars of ^QX500 on XIDX from 1978-01-01.
SELECT trade_date, open, high, low, close, volume FROM ${curated_bars}
WHERE exchange_code = 'XIDX' AND symbol = '^QX500' AND trade_date >= DATE '1978-01-01'
