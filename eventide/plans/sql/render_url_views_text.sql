WITH v AS (SELECT url, (epoch_ms(ts) // 10000) * 10000 AS s, count(*) AS n FROM click_events
           WHERE ts IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2)
SELECT url, s AS window_start_ms,
       'UrlView{urlName=''' || url || ''', visitCount=' || CAST(n AS VARCHAR) || ', startTime='
       || regexp_replace(strftime(make_timestamp(s * 1000), '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '') || ', endTime='
       || regexp_replace(strftime(make_timestamp((s + 10000) * 1000), '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '') || '}' AS text
FROM v
