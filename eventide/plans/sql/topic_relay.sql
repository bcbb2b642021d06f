SELECT line AS value FROM raw_log_lines
