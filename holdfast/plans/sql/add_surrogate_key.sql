SELECT symbol, date_bought, price, broker,
    md5(coalesce(symbol, '') || '||' || coalesce(strftime(date_bought, '%Y-%m-%d'), '') || '||'
        || coalesce(CAST(price AS VARCHAR), '') || '||' || coalesce(broker, '')) AS id
FROM trades
