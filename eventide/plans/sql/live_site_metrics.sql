WITH f AS (SELECT seq, line, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS a FROM raw_log_lines),
     g AS (SELECT seq, a, len(a) AS n,
                  regexp_replace(a[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
                  regexp_replace(a[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
                  regexp_replace(a[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
           FROM f),
     h AS (SELECT *, CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS BIGINT) END AS ms FROM g),
     parsed AS (SELECT seq,
                  CASE WHEN n < 3 THEN 'too_few_fields' WHEN ms IS NULL THEN 'bad_millis' END AS error,
                  f1, f2, ms FROM h),
     c AS (SELECT DISTINCT f1 AS user_name, f2 AS url, ms, ms - ((ms % 10000) + 10000) % 10000 AS window_start_ms
           FROM parsed WHERE error IS NULL),
     u AS (SELECT window_start_ms, url, count(*) AS n FROM c GROUP BY 1, 2),
     t AS (SELECT window_start_ms, list_slice(list(url ORDER BY n DESC, url), 1, 2) AS top_urls FROM u GROUP BY 1)

SELECT window_start_ms, count(*) AS pv, count(DISTINCT user_name) AS uv, count(*) / count(DISTINCT user_name) AS pv_per_uv,
       any_value(top_urls) AS top_urls
FROM c JOIN t USING (window_start_ms) GROUP BY 1
