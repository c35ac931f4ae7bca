SELECT date,
    CAST(year(date) * 10000 + day(date) * 100 + month(date) AS INTEGER) AS fact_date_id,
    CAST(strftime(date, '%Y%m%d') AS INTEGER) AS calendar_date_id
FROM (SELECT DISTINCT date FROM quotes)
