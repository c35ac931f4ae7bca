WITH
--@ facts
done AS (SELECT 1)
SELECT symbol, date, currency, rate AS currency_exchange_rate FROM valued
