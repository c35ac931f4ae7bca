WITH
--@ classified
price_source AS (SELECT * FROM classified WHERE category = 'investment_options' AND status = 'ok'),
fx_source AS (SELECT * FROM classified WHERE false),
--@ payload_bars
done AS (SELECT 1)
SELECT response_id, symbol, date, open, high, low, close, volume FROM price_bars
