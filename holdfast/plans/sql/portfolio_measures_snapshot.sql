WITH
--@ totals
--@ close_sums
--@ pooled
latest AS (SELECT max(date) AS l FROM close_sums),
done AS (SELECT 1)
SELECT t.total_value, t.product_profit, t.currency_profit, t.unrealized_total_profit,
    (SELECT value FROM close_sums ORDER BY date LIMIT 1) AS earliest_value,
    (SELECT value FROM close_sums ORDER BY date DESC LIMIT 1) AS latest_value,
    (SELECT value FROM close_sums, latest WHERE date <= CAST(l - INTERVAL 6 MONTH AS DATE) ORDER BY date DESC LIMIT 1) AS value_6_months_ago,
    (SELECT value FROM close_sums, latest WHERE date <= CAST(l - INTERVAL 60 MONTH AS DATE) ORDER BY date DESC LIMIT 1) AS value_5_years_ago,
    pr.cagr_all_time, pr.cagr_1y, pr.cagr_5y,
    CAST(t.total_value AS DOUBLE) * pow(1.05, 20) AS forecast_5pct_20y,
    CAST(t.total_value AS DOUBLE) * pow(1.07, 20) AS forecast_7pct_20y,
    CAST(t.total_value AS DOUBLE) * pow(1 + p.r, 20) AS forecast_custom_20y
FROM totals t, pooled_rates pr, pooled_rate p
