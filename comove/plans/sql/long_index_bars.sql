-- The wide index download as long daily bars.
SELECT symbol, trade_date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       volume
FROM (
    SELECT '^QX500' AS symbol, trade_date, open__qx500 AS open, high__qx500 AS high, low__qx500 AS low,
           close__qx500 AS close, volume__qx500 AS volume FROM wide_downloads
    UNION ALL
    SELECT '^QXALL', trade_date, open__qxall, high__qxall, low__qxall, close__qxall, volume__qxall FROM wide_downloads
    UNION ALL
    SELECT '^QXSML', trade_date, open__qxsml, high__qxsml, low__qxsml, close__qxsml, volume__qxsml FROM wide_downloads
    UNION ALL
    SELECT '^QXTEC', trade_date, open__qxtec, high__qxtec, low__qxtec, close__qxtec, volume__qxtec FROM wide_downloads
)
