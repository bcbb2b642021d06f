SELECT min(seq) AS seq, user_name, url, ts, arg_min(arrival_ts, seq) AS arrival_ts, count(*) AS deliveries
FROM click_events WHERE url IS NOT NULL AND ts IS NOT NULL GROUP BY user_name, url, ts
