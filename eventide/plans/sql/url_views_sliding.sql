SELECT url, count(*) AS visit_count, s AS window_start_ms, s + 10000 AS window_end_ms
FROM (SELECT url, (epoch_ms(ts) // 2000 - i) * 2000 AS s
      FROM click_events, range(5) r(i)
      WHERE ts IS NOT NULL AND url IS NOT NULL)
GROUP BY url, s
