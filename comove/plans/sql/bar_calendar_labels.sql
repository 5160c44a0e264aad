-- Each curated bar's month start, month end and yyyy-MM label.
SELECT exchange_code, symbol, trade_date, CAST(date_trunc('month', trade_date) AS DATE) AS period,
       last_day(trade_date) AS period_end, strftime(trade_date, '%Y-%m') AS label
FROM ${curated_bars}
