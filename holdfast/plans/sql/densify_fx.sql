WITH
--@ dense_fx
done AS (SELECT 1)
SELECT from_currency, to_currency, date, open, high, low, close FROM dense_fx
