--@ facts
totals AS (
    SELECT date,
        CAST(sum(total_value) AS DECIMAL(38, 10)) AS total_value,
        CAST(sum(product_profit) AS DECIMAL(38, 10)) AS product_profit,
        CAST(sum(currency_profit) AS DECIMAL(38, 10)) AS currency_profit,
        CAST(sum(unrealized_total_profit) AS DECIMAL(38, 10)) AS unrealized_total_profit
    FROM facts WHERE date = (SELECT max(date) FROM facts)
    GROUP BY date
),
symbol_totals AS (
    SELECT f.symbol, f.date,
        CAST(f.total_value AS DECIMAL(38, 10)) AS total_value,
        CAST(f.product_profit AS DECIMAL(38, 10)) AS product_profit,
        CAST(f.currency_profit AS DECIMAL(38, 10)) AS currency_profit,
        CAST(f.unrealized_total_profit AS DECIMAL(38, 10)) AS unrealized_total_profit
    FROM facts f
    JOIN (SELECT symbol, max(date) AS date FROM facts GROUP BY symbol) m
        ON m.symbol = f.symbol AND m.date = f.date
),
