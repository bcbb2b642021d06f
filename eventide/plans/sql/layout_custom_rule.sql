SELECT line_id, line_no, CASE WHEN line_no <= 4 THEN 0 ELSE 1 END AS shard FROM text_lines
