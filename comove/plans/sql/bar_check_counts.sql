-- Curated bars failing each check, per vendor.
WITH c AS (
    SELECT vendor,
           close IS NULL AS close_missing,
           coalesce(low <= 0, false) AS low_not_positive,
           coalesce(high < low, false) AS high_below_low,
           coalesce(open < low OR open > high, false) OR coalesce(close < low OR close > high, false) AS outside_range,
           volume IS NULL AS volume_missing,
           coalesce(volume < 0, false) AS volume_negative
    FROM ${curated_bars}
)
SELECT check_name, vendor, n_rows FROM (
    UNPIVOT (SELECT vendor,
                    count(*) FILTER (WHERE close_missing) AS close_missing,
                    count(*) FILTER (WHERE low_not_positive) AS low_not_positive,
                    count(*) FILTER (WHERE high_below_low) AS high_below_low,
                    count(*) FILTER (WHERE outside_range) AS outside_range,
                    count(*) FILTER (WHERE volume_missing) AS volume_missing,
                    count(*) FILTER (WHERE volume_negative) AS volume_negative
             FROM c GROUP BY vendor)
    ON close_missing, low_not_positive, high_below_low, outside_range, volume_missing, volume_negative
    INTO NAME check_name VALUE n_rows)
WHERE n_rows > 0
