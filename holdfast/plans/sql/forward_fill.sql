WITH
--@ dense_prices
done AS (SELECT 1)
SELECT d.symbol, d.date, d.open, d.high, d.low, d.close, b.volume
FROM dense_prices d LEFT JOIN bars b ON b.symbol = d.symbol AND b.date = d.date
