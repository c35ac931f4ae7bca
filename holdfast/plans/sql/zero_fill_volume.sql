WITH
--@ dense_prices
done AS (SELECT 1)
SELECT symbol, date, volume FROM dense_prices
