SELECT user_name, make_timestamp((epoch_ms(ts) // 10000) * 10000 * 1000) AS window_start,
       make_timestamp(((epoch_ms(ts) // 10000) * 10000 + 10000) * 1000) AS window_end, count(*) AS clicks
FROM click_events WHERE ts IS NOT NULL GROUP BY ALL
