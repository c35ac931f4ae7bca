WITH
--@ classified
done AS (SELECT 1)
SELECT category, series, ingest_date, body FROM landed
