WITH
--@ dense_prices
done AS (SELECT 1)
SELECT symbol, date, open, high, low, close, volume FROM dense_prices
