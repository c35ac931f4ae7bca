WITH
--@ totals
done AS (SELECT 1)
SELECT r.rate, t.total_value AS current_value, CAST(t.total_value AS DOUBLE) * pow(1 + r.rate, 20) AS forecast
FROM totals t, (VALUES (0.05::DOUBLE), (0.07::DOUBLE)) r(rate)
