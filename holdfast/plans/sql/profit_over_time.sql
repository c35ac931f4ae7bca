WITH
--@ facts
done AS (SELECT 1)
SELECT date,
    CAST(sum(product_profit) AS DECIMAL(38, 10)) AS product_profit,
    CAST(sum(currency_profit) AS DECIMAL(38, 10)) AS currency_profit,
    CAST(sum(unrealized_total_profit) AS DECIMAL(38, 10)) AS unrealized_total_profit
FROM facts GROUP BY date
