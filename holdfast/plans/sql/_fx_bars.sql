fx_bars AS (
    SELECT from_currency, to_currency, date, open, high, low, close
    FROM (
        SELECT f.*, row_number() OVER (
            PARTITION BY from_currency, to_currency, date ORDER BY ingest_date DESC) AS rn
        FROM fx_quotes f
    ) WHERE rn = 1 AND date <= {as_of}
),
