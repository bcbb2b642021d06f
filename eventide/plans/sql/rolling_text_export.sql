SELECT seq, coalesce(strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d--%H'), 'none') AS bucket, 'Event{user=''' || coalesce(user_name, 'null') || ''', url=''' || coalesce(url, 'null') || ''', timestamp='
       || coalesce(regexp_replace(strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', ''), 'null') || '}' AS line FROM click_events
