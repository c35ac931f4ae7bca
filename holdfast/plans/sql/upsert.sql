WITH existing AS (
    SELECT * FROM (SELECT q.*, row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_date DESC) AS rn
                   FROM quotes q WHERE ingest_date <= DATE '2026-06-30') WHERE rn = 1
),
batch AS (
    SELECT * FROM (SELECT q.*, row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_date DESC) AS rn
                   FROM quotes q WHERE ingest_date > DATE '2026-06-30') WHERE rn = 1
)
SELECT symbol, date, open, high, low, close, volume, ingest_date FROM existing e
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.symbol IS NOT DISTINCT FROM e.symbol AND b.date IS NOT DISTINCT FROM e.date)
UNION ALL
SELECT symbol, date, open, high, low, close, volume, ingest_date FROM batch
