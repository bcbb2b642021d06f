SELECT line_id, CAST(s AS INTEGER) AS shard, value FROM text_lines, range(8) r(s)
