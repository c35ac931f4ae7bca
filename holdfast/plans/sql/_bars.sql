bars AS (
    SELECT symbol, date, open, high, low, close, volume, ingest_date
    FROM (
        SELECT q.*, row_number() OVER (
            PARTITION BY symbol, date ORDER BY ingest_date DESC) AS rn
        FROM quotes q
    ) WHERE rn = 1
),
