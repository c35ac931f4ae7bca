SELECT symbol, date_bought, CAST(price AS DOUBLE) AS price, CAST(amount AS DOUBLE) AS amount,
    CAST(cost_of_buy AS DOUBLE) AS cost_of_buy, currency, CAST(exchange_rate AS DOUBLE) AS exchange_rate, broker
FROM trades
