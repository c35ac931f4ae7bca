WITH
--@ dense_prices
done AS (SELECT 1)
SELECT date, symbol, CAST(sum(close) AS DECIMAL(30, 10)) AS close_sum FROM dense_prices
WHERE date >= CAST({as_of} + INTERVAL 1 DAY - INTERVAL 5 YEAR AS DATE) AND date <= {as_of}
GROUP BY date, symbol
