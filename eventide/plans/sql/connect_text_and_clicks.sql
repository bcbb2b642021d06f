SELECT 'text' AS source, line_id AS id, 'Connect ' || value AS value FROM text_lines
UNION ALL SELECT 'click', seq, 'Connect ' || 'Event{user=''' || coalesce(user_name, 'null') || ''', url=''' || coalesce(url, 'null') || ''', timestamp='
       || coalesce(regexp_replace(strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', ''), 'null') || '}' FROM click_events
