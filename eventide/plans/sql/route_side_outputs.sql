SELECT seq, CASE WHEN user_name = 'crawler_q7' THEN 'a' WHEN user_name = 'uptime_probe' THEN 'b' ELSE 'main' END AS route FROM click_events
