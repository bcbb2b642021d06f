SELECT line_id, value FROM text_lines WHERE length(value) > 10
