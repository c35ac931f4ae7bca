WITH
--@ totals
--@ calendar
done AS (SELECT 1)
SELECT c.date, r.rate, CAST(t.total_value AS DOUBLE) * pow(1 + r.rate, (c.date - t.date) / 365.0) AS forecast
FROM calendar c, totals t, (VALUES (0.05::DOUBLE), (0.07::DOUBLE)) r(rate)
WHERE c.date > t.date
