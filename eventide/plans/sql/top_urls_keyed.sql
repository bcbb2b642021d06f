WITH c AS (SELECT url, s, count(*) AS n
           FROM (SELECT url, (epoch_ms(ts) // 2000 - i) * 2000 AS s FROM click_events, range(5) r(i)
                 WHERE ts IS NOT NULL AND url IS NOT NULL) GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY n DESC, url COLLATE "C" ASC) AS rk FROM c)
SELECT s AS window_start_ms, s + 10000 AS window_end_ms, CAST(rk AS INTEGER) AS rank, url, n AS visit_count
FROM r WHERE rk <= 2
