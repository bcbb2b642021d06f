SELECT CAST(seq AS VARCHAR) AS doc_id, CAST(json_object(user_name, url) AS VARCHAR) AS doc FROM click_events
