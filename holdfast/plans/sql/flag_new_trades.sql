SELECT t.symbol, t.date_bought, t.price, t.amount, t.cost_of_buy, t.currency, t.exchange_rate, t.broker,
    (h.symbol IS NULL OR t.date_bought > DATE '2025-12-31') AS is_new
FROM trades t
LEFT JOIN (SELECT DISTINCT symbol FROM trades WHERE date_bought <= DATE '2025-12-31') h ON h.symbol = t.symbol
