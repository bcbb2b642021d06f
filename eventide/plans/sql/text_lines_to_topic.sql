SELECT value FROM text_lines
