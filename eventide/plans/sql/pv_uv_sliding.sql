SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10) * 1000) AS window_end,
       count(*) AS pv, count(DISTINCT user_name) AS uv,
       count(*)::DOUBLE / count(DISTINCT user_name) AS pv_per_uv,
       (count(*) // count(DISTINCT user_name))::DOUBLE AS pv_per_uv_floor
FROM (SELECT user_name, (epoch_ms(ts) // 2 - i) * 2 AS s FROM click_events, range(5) r(i) WHERE ts IS NOT NULL)
GROUP BY s
