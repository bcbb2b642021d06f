WITH f0 AS (SELECT 1), f AS (SELECT seq, line, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS a FROM raw_log_lines),
     g AS (SELECT seq, a, len(a) AS n,
                  regexp_replace(a[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
                  regexp_replace(a[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
                  regexp_replace(a[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
           FROM f),
     h AS (SELECT *, CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS BIGINT) END AS ms FROM g),
     parsed AS (SELECT seq,
                  CASE WHEN n < 3 THEN 'too_few_fields' WHEN ms IS NULL THEN 'bad_millis' END AS error,
                  f1, f2, ms FROM h)
,
parsed_ok AS (SELECT seq, f2 AS url, make_timestamp(ms * 1000) AS ts FROM parsed WHERE error IS NULL)

, t AS (SELECT seq, url, epoch_ms(ts) AS ms FROM parsed_ok),
     w AS (SELECT *, max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm,
                  (ms // 10000) * 10000 AS s FROM t),
     st AS (SELECT *, CASE WHEN ms IS NULL THEN NULL
                           WHEN wm IS NULL OR wm < s + 10000 - 1 THEN 'on_time'
                           WHEN wm < s + 10000 - 1 + 60000 THEN 'allowed' ELSE 'late' END AS status FROM w)

SELECT url, count(*) AS visit_count, s AS window_start_ms, s + 10000 AS window_end_ms
FROM st WHERE status IN ('on_time', 'allowed') AND url IS NOT NULL GROUP BY url, s
