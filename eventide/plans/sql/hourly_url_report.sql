WITH c AS (SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS h, url, count(*) AS views, count(DISTINCT user_name) AS users
           FROM click_events WHERE ts IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY views DESC, url COLLATE "C" ASC) AS rk FROM c)
SELECT h AS hour_start, CAST(rk AS INTEGER) AS rank, url, views, users FROM r WHERE rk <= 10
