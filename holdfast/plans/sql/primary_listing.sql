SELECT io_symbol, max(exchange_symbol) AS exchange_symbol FROM listings GROUP BY io_symbol
