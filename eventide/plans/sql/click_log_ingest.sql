WITH f AS (SELECT seq, line, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS a FROM raw_log_lines),
     g AS (SELECT seq, a, len(a) AS n,
                  regexp_replace(a[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
                  regexp_replace(a[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
                  regexp_replace(a[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
           FROM f),
     h AS (SELECT *, CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS BIGINT) END AS ms FROM g),
     parsed AS (SELECT seq,
                  CASE WHEN n < 3 THEN 'too_few_fields' WHEN ms IS NULL THEN 'bad_millis' END AS error,
                  f1, f2, ms FROM h)

SELECT seq, CASE WHEN error IS NULL THEN f1 END AS user_name, CASE WHEN error IS NULL THEN f2 END AS url,
       CASE WHEN error IS NULL THEN make_timestamp(ms * 1000) END AS ts, error FROM parsed
