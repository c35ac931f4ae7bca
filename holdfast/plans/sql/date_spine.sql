WITH
--@ dense_prices
done AS (SELECT 1)
SELECT s.symbol, s.date, b.open, b.high, b.low, b.close, b.volume
FROM price_spine s LEFT JOIN bars b ON b.symbol = s.symbol AND b.date = s.date
