--@ dense_prices
close_sums AS (
    SELECT date, CAST(sum(close) AS DECIMAL(38, 10)) AS value FROM dense_prices
    GROUP BY date HAVING sum(close) IS NOT NULL
),
