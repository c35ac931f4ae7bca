WITH
--@ positions
done AS (SELECT 1)
SELECT symbol, date,
    CAST(CASE WHEN units <> 0 THEN CAST(base_cost AS DOUBLE) / CAST(units AS DOUBLE) END AS DECIMAL(20, 10)) AS avg_buy_price,
    CAST(CASE WHEN units <> 0 THEN CAST(rate_weight AS DOUBLE) / CAST(units AS DOUBLE) END AS DECIMAL(38, 19)) AS avg_rate
FROM positions
