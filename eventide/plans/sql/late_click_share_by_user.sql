SELECT user_name, count(*) AS clicks,
       count(*) FILTER (WHERE epoch_ms(arrival_ts) - epoch_ms(ts) > 2000) AS late_2s,
       count(*) FILTER (WHERE epoch_ms(arrival_ts) - epoch_ms(ts) > 60000) AS late_60s,
       count(*) FILTER (WHERE epoch_ms(arrival_ts) - epoch_ms(ts) > 1800000) AS late_30min,
       (count(*) FILTER (WHERE epoch_ms(arrival_ts) - epoch_ms(ts) > 2000))::DOUBLE / count(*) AS late_share
FROM click_events WHERE ts IS NOT NULL GROUP BY user_name
