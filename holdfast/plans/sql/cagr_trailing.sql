WITH
--@ growth
done AS (SELECT 1)
SELECT symbol, cagr_1y, cagr_5y FROM rates
