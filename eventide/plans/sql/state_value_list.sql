SELECT seq, id, coalesce(list(age) FILTER (WHERE age IS NOT NULL) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING), []) AS ages FROM student_records
