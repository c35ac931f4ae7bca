WITH declared(table_name, column_name, declared_type) AS (
    VALUES
        ('exchanges', 'symbol', 'string'), ('exchanges', 'region', 'string'),
        ('exchanges', 'market_open', 'string'), ('exchanges', 'market_close', 'string'),
        ('exchanges', 'currency', 'string'),
        ('instruments', 'symbol', 'string'), ('instruments', 'name', 'string'), ('instruments', 'type', 'string'),
        ('listings', 'io_symbol', 'string'), ('listings', 'exchange_symbol', 'string'),
        ('quotes', 'symbol', 'string'), ('quotes', 'date', 'date'),
        ('quotes', 'open', 'decimal(20,10)'), ('quotes', 'high', 'decimal(20,10)'),
        ('quotes', 'low', 'decimal(20,10)'), ('quotes', 'close', 'decimal(20,10)'), ('quotes', 'volume', 'bigint'),
        ('fx_quotes', 'from_currency', 'string'), ('fx_quotes', 'to_currency', 'string'), ('fx_quotes', 'date', 'date'),
        ('fx_quotes', 'open', 'decimal(38,19)'), ('fx_quotes', 'high', 'decimal(38,19)'),
        ('fx_quotes', 'low', 'decimal(38,19)'), ('fx_quotes', 'close', 'decimal(38,19)'),
        ('trades', 'symbol', 'string'), ('trades', 'date_bought', 'date'),
        ('trades', 'price', 'decimal(20,10)'), ('trades', 'amount', 'decimal(20,10)'),
        ('trades', 'cost_of_buy', 'decimal(20,10)'), ('trades', 'currency', 'string'),
        ('trades', 'exchange_rate', 'decimal(38,19)'), ('trades', 'broker', 'string')
),
actual AS (
    SELECT table_name, column_name,
        CASE
            WHEN data_type = 'VARCHAR' THEN 'string'
            WHEN data_type = 'INTEGER' THEN 'int'
            WHEN data_type = 'BIGINT' THEN 'bigint'
            WHEN data_type = 'DATE' THEN 'date'
            WHEN data_type = 'DOUBLE' THEN 'double'
            WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
            ELSE replace(lower(data_type), ' ', '')
        END AS actual_type
    FROM duckdb_columns()
    WHERE table_name IN ('exchanges', 'instruments', 'listings', 'quotes', 'fx_quotes', 'trades')
)
SELECT coalesce(d.table_name, a.table_name) AS table_name, coalesce(d.column_name, a.column_name) AS column_name,
    d.declared_type, a.actual_type,
    CASE WHEN d.declared_type IS NULL THEN 'extra' WHEN a.actual_type IS NULL THEN 'missing'
         WHEN d.declared_type <> a.actual_type THEN 'type_mismatch' ELSE 'ok' END AS status
FROM declared d FULL OUTER JOIN actual a ON a.table_name = d.table_name AND a.column_name = d.column_name
