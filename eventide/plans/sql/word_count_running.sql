WITH t AS (SELECT line_id, unnest(generate_series(0, len(a) - 1)) AS pos, unnest(a) AS word
           FROM (SELECT line_id, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS a FROM text_lines) WHERE len(a) > 0)
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS n
FROM t
