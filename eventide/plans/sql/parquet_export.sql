SELECT seq, user_name, url, ts, arrival_ts, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date FROM click_events
