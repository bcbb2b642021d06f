SELECT * FROM (
  SELECT CAST(seq AS VARCHAR) AS row_key, 'c' AS family, 'user_name' AS qualifier, user_name AS value FROM click_events
  UNION ALL SELECT CAST(seq AS VARCHAR), 'c', 'url', url FROM click_events
  UNION ALL SELECT CAST(seq AS VARCHAR), 'c', 'ts', strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') FROM click_events
  UNION ALL SELECT CAST(seq AS VARCHAR), 'c', 'arrival_ts', strftime(arrival_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') FROM click_events
) WHERE value IS NOT NULL
