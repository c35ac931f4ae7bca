WITH
--@ dense_prices
done AS (SELECT 1)
SELECT DISTINCT symbol FROM dense_prices
