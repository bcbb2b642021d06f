SELECT seq, id, '通过 Aggregate 算的结果为 ' || CAST(coalesce(sum(age) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING), 0) AS VARCHAR) AS result FROM student_records
