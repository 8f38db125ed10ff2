-- Litres off bottles × bottle size, or gallons off litres × 0.264172, by more than 0.01.
WITH v AS (SELECT
   coalesce(bottles_sold IS NOT NULL AND bottle_volume_ml IS NOT NULL AND volume_sold_liters IS NOT NULL
            AND NOT isnan(volume_sold_liters)
            AND abs(volume_sold_liters - bottles_sold::DOUBLE * bottle_volume_ml / 1000.0) > 0.01, false)
   OR coalesce(volume_sold_liters IS NOT NULL AND NOT isnan(volume_sold_liters)
            AND volume_sold_gallons IS NOT NULL AND NOT isnan(volume_sold_gallons)
            AND abs(volume_sold_gallons - volume_sold_liters * 0.264172) > 0.01, false) AS bad
  FROM invoice_lines)
SELECT 'check_volume_consistency' AS rule, count(*) AS checked_rows,
       count(*) FILTER (WHERE bad) AS violations, count(*) FILTER (WHERE bad) = 0 AS passed
FROM v
