WITH
--@ totals
--@ pooled
done AS (SELECT 1)
SELECT p.r AS rate, t.total_value AS current_value, CAST(t.total_value AS DOUBLE) * pow(1 + p.r, 20) AS forecast
FROM totals t, pooled_rate p
