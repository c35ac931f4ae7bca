SELECT keywords, 'function=SYMBOL_SEARCH&keywords=' || keywords AS request
FROM (SELECT DISTINCT keywords FROM search_responses)
