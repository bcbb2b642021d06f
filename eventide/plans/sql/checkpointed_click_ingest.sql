SELECT seq, user_name, url, ts, arrival_ts FROM click_events
