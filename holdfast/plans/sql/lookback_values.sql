WITH
--@ close_sums
latest AS (SELECT max(date) AS l FROM close_sums),
done AS (SELECT 1)
SELECT l AS latest_date,
    (SELECT value FROM close_sums WHERE date <= CAST(l - INTERVAL 6 MONTH AS DATE) ORDER BY date DESC LIMIT 1) AS value_6_months_ago,
    (SELECT value FROM close_sums WHERE date <= CAST(l - INTERVAL 60 MONTH AS DATE) ORDER BY date DESC LIMIT 1) AS value_5_years_ago
FROM latest
