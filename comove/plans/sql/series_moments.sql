-- Whole-history mean and sample deviation over each pairing's joined rows.
SELECT pair_id, count(indicator) AS n_indicator, avg(indicator) AS mean_indicator,
       stddev_samp(indicator) AS std_indicator, count(close) AS n_close, avg(close) AS mean_close,
       stddev_samp(close) AS std_close
FROM ${aligned} GROUP BY pair_id
