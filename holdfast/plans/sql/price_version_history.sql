WITH deliveries AS (SELECT DISTINCT symbol, date, open, high, low, close, volume, ingest_date FROM quotes),
marked AS (
    SELECT d.*, NOT EXISTS (
        SELECT 1 FROM deliveries p
        WHERE p.symbol = d.symbol AND p.date = d.date
            AND p.ingest_date = (SELECT max(q.ingest_date) FROM deliveries q
                                 WHERE q.symbol = d.symbol AND q.date = d.date AND q.ingest_date < d.ingest_date)
            AND p.open IS NOT DISTINCT FROM d.open AND p.high IS NOT DISTINCT FROM d.high
            AND p.low IS NOT DISTINCT FROM d.low AND p.close IS NOT DISTINCT FROM d.close
            AND p.volume IS NOT DISTINCT FROM d.volume
    ) AS begins
    FROM deliveries d
),
versions AS (SELECT * FROM marked WHERE begins)
SELECT v.symbol, v.date, v.open, v.high, v.low, v.close, v.volume, v.ingest_date AS valid_from,
    min(n.ingest_date) AS valid_to, count(n.ingest_date) = 0 AS is_current
FROM versions v
LEFT JOIN versions n ON n.symbol = v.symbol AND n.date = v.date AND n.ingest_date > v.ingest_date
GROUP BY ALL
