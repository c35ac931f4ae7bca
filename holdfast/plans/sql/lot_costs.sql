SELECT symbol, date_bought, currency, amount,
    CAST(price * amount AS DECIMAL(38, 10)) AS local_cost,
    CAST(CAST(price * amount AS DECIMAL(28, 12)) * CAST(exchange_rate AS DECIMAL(18, 10)) AS DECIMAL(38, 10)) AS base_cost,
    CAST(CAST(exchange_rate AS DECIMAL(18, 10)) * amount AS DECIMAL(38, 10)) AS rate_weight
FROM trades
