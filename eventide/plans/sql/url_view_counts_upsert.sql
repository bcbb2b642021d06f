SELECT url, (epoch_ms(ts) // 10000) * 10000 AS window_start_ms, (epoch_ms(ts) // 10000) * 10000 + 10000 AS window_end_ms,
       count(*) AS visit_count FROM click_events WHERE ts IS NOT NULL AND url IS NOT NULL GROUP BY ALL
