WITH
--@ entries
done AS (SELECT 1)
SELECT entry_id, symbol, date_bought, price, amount, cost_of_buy, currency, exchange_rate, broker FROM normalized
