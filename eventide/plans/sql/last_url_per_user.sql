SELECT user_name, arg_max(url, seq) AS url FROM click_events WHERE url IS NOT NULL GROUP BY 1
