WITH
--@ dense_prices
done AS (SELECT 1)
SELECT symbol, date, close FROM dense_prices
WHERE date >= CAST({as_of} + INTERVAL 1 DAY - INTERVAL 5 YEAR AS DATE) AND date <= {as_of}
