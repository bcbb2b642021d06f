SELECT seq, id, first_value(name) OVER (PARTITION BY id ORDER BY seq) AS name, max(age) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS age_max FROM student_records
