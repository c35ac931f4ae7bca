--@ dense_prices
extreme AS (
    SELECT symbol, date, max(close) AS x FROM dense_prices WHERE close IS NOT NULL GROUP BY symbol, date
),
ends AS (
    SELECT symbol, min(date) AS f, max(date) AS l FROM extreme GROUP BY symbol
),
starts AS (
    SELECT e.symbol, e.f, e.l,
        coalesce((SELECT max(x2.date) FROM extreme x2 WHERE x2.symbol = e.symbol
                  AND x2.date <= CAST(e.l - INTERVAL 12 MONTH AS DATE)), e.f) AS p1,
        coalesce((SELECT max(x5.date) FROM extreme x5 WHERE x5.symbol = e.symbol
                  AND x5.date <= CAST(e.l - INTERVAL 60 MONTH AS DATE)), e.f) AS p5
    FROM ends e
),
growth AS (
    SELECT s.symbol, s.f, s.l,
        CAST(12 * (year(s.l) - year(s.f)) + month(s.l) - month(s.f) AS INTEGER) AS n_all,
        12 * (year(s.l) - year(s.p1)) + month(s.l) - month(s.p1) AS n1,
        12 * (year(s.l) - year(s.p5)) + month(s.l) - month(s.p5) AS n5,
        CAST(xf.x AS DOUBLE) AS pv_all, CAST(x1.x AS DOUBLE) AS pv1, CAST(x5.x AS DOUBLE) AS pv5,
        CAST(xl.x AS DOUBLE) AS fv
    FROM starts s
    JOIN extreme xf ON xf.symbol = s.symbol AND xf.date = s.f
    JOIN extreme xl ON xl.symbol = s.symbol AND xl.date = s.l
    JOIN extreme x1 ON x1.symbol = s.symbol AND x1.date = s.p1
    JOIN extreme x5 ON x5.symbol = s.symbol AND x5.date = s.p5
),
rates AS (
    SELECT symbol, f, l, n_all,
        CASE WHEN pv_all > 0 AND n_all > 0 THEN pow(fv / pv_all, 12.0 / n_all) - 1 END AS cagr_all_time,
        CASE WHEN pv1 > 0 AND n1 > 0 THEN pow(fv / pv1, 12.0 / n1) - 1 END AS cagr_1y,
        CASE WHEN pv5 > 0 AND n5 > 0 THEN pow(fv / pv5, 12.0 / n5) - 1 END AS cagr_5y
    FROM growth
),
