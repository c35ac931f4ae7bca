WITH
--@ silver_batches
done AS (SELECT 1)
SELECT from_currency, to_currency, date, open, high, low, close FROM fx_day_dense
WHERE ingest_date = (SELECT max(ingest_date) FROM provider_responses WHERE category = 'exchange_rate')
