SELECT user_name, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10) * 1000) AS window_end,
       count(*) AS clicks
FROM (SELECT user_name, epoch_ms(ts) AS ms, (epoch_ms(ts) // 3 - i) * 3 AS s
      FROM click_events, range(4) r(i) WHERE ts IS NOT NULL)
WHERE ms >= s AND ms < s + 10
GROUP BY user_name, s
