SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS n
FROM click_events
