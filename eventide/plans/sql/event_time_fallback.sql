SELECT seq, coalesce(ts, arrival_ts) AS event_ts, ts IS NULL AS from_arrival FROM click_events
