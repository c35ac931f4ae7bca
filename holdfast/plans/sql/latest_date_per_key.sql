SELECT symbol, max(date) AS latest_date FROM quotes GROUP BY symbol
