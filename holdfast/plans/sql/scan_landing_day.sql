WITH
--@ classified
done AS (SELECT 1)
SELECT series, body FROM landed
WHERE category = 'investment_options'
  AND ingest_date = (SELECT max(ingest_date) FROM provider_responses WHERE category = 'investment_options')
