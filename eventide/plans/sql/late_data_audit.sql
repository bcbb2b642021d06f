WITH t AS (SELECT seq, url, epoch_ms(ts) AS ms FROM click_events),
     w AS (SELECT *, max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm,
                  (ms // 10000) * 10000 AS s FROM t),
     st AS (SELECT *, CASE WHEN ms IS NULL THEN NULL
                           WHEN wm IS NULL OR wm < s + 10000 - 1 THEN 'on_time'
                           WHEN wm < s + 10000 - 1 + 60000 THEN 'allowed' ELSE 'late' END AS status FROM w)

SELECT make_timestamp(s * 1000) AS window_start, count(*) FILTER (WHERE status = 'on_time') AS on_time,
       count(*) FILTER (WHERE status = 'allowed') AS allowed, count(*) FILTER (WHERE status = 'late') AS late
FROM st WHERE ms IS NOT NULL GROUP BY s
