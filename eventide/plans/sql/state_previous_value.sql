SELECT seq, id, age, lag(age) OVER (PARTITION BY id ORDER BY seq) AS prev_age FROM student_records
