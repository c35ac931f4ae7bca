WITH days AS (
    SELECT CAST(unnest(generate_series(make_date(min(year(date_bought)), 1, 1),
        make_date(max(year(date_bought)), 12, 31), INTERVAL 1 DAY)) AS DATE) AS date
    FROM trades HAVING min(date_bought) IS NOT NULL
)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month_no,
    monthname(date) AS month, CAST(quarter(date) AS INTEGER) AS quarter_no,
    'Qtr ' || CAST(quarter(date) AS VARCHAR) AS quarter, CAST(day(date) AS INTEGER) AS day
FROM days
