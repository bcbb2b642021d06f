SELECT user_name, url FROM click_events
