SELECT l.symbol, q.latest_date,
    CASE WHEN q.latest_date IS NULL OR {as_of} - q.latest_date > 90 THEN 'full' ELSE 'compact' END AS output_size
FROM (SELECT DISTINCT io_symbol AS symbol FROM listings) l
LEFT JOIN (SELECT symbol, max(date) AS latest_date FROM quotes GROUP BY symbol) q ON q.symbol = l.symbol
