calendar AS (
    SELECT CAST(unnest(generate_series({as_of},
        make_date(year({as_of}) + 20, 12, 31), INTERVAL 1 DAY)) AS DATE) AS date
),
