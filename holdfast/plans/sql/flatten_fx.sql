WITH
--@ classified
price_source AS (SELECT * FROM classified WHERE false),
fx_source AS (SELECT * FROM classified WHERE category = 'exchange_rate' AND status = 'ok'),
--@ payload_bars
done AS (SELECT 1)
SELECT response_id, from_currency, to_currency, date, open, high, low, close FROM fx_payload_bars
