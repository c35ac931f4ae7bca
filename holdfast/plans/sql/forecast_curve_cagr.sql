WITH
--@ totals
--@ pooled
--@ calendar
done AS (SELECT 1)
SELECT c.date, p.r AS rate, CAST(t.total_value AS DOUBLE) * pow(1 + p.r, (c.date - t.date) / 365.0) AS forecast
FROM calendar c, totals t, pooled_rate p
WHERE c.date > t.date
