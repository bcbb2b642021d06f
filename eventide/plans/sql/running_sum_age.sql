SELECT seq, id, first_value(name) OVER (PARTITION BY id ORDER BY seq) AS name, CAST(sum(age) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS age_sum FROM student_records
