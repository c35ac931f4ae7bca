WITH
--@ facts
pairs AS (
    SELECT a.date, sum(CAST(b.number_owned AS DOUBLE) * CAST(a.value_single_io AS DOUBLE)) AS value,
        sum(CAST(b.number_owned AS DOUBLE) * CAST(b.value_single_io AS DOUBLE)) AS last_value
    FROM daily_result a JOIN daily_result b ON b.symbol = a.symbol AND b.date = a.date - 1
    WHERE b.number_owned > 0 AND a.value_single_io IS NOT NULL AND b.value_single_io IS NOT NULL
    GROUP BY a.date
),
growths AS (
    SELECT d.date, CASE WHEN p.last_value > 0 THEN p.value / p.last_value ELSE 1 END AS growth
    FROM (SELECT DISTINCT date FROM daily_result) d LEFT JOIN pairs p ON p.date = d.date
),
indexed AS (
    SELECT date, growth, exp(sum(ln(growth)) OVER (ORDER BY date)) AS value FROM growths
),
peaks AS (SELECT *, greatest(1, max(value) OVER (ORDER BY date)) AS peak FROM indexed)
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
    exp(sum(ln(growth))) - 1 AS monthly_return,
    max_by(value, date) AS index_end,
    max_by(value / peak, date) - 1 AS drawdown
FROM peaks GROUP BY 1
