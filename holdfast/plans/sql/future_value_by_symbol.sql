WITH
--@ totals
--@ pooled
done AS (SELECT 1)
SELECT s.symbol, s.total_value AS current_value,
    CAST(s.total_value AS DOUBLE) * pow(1.05, 20) AS forecast_5pct_20y,
    CAST(s.total_value AS DOUBLE) * pow(1.07, 20) AS forecast_7pct_20y,
    CAST(s.total_value AS DOUBLE) * pow(1 + p.r, 20) AS forecast_custom_20y
FROM symbol_totals s, pooled_rate p
