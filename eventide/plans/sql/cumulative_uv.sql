WITH w AS (SELECT (epoch_ms(ts) // 10000) * 10000 AS s, count(DISTINCT user_name) AS uv
           FROM click_events WHERE ts IS NOT NULL GROUP BY 1),
     f AS (SELECT user_name, min(epoch_ms(ts)) AS first_ms FROM click_events WHERE ts IS NOT NULL GROUP BY 1)
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end, uv,
       (SELECT count(*) FROM f WHERE f.first_ms < w.s + 10000) AS cumulative_uv
FROM w
