SELECT seq, id, first_value(name) OVER (PARTITION BY id ORDER BY seq) AS name, min(age) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS age_min FROM student_records
