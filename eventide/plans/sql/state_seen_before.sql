SELECT seq, id, age, CASE WHEN seq > min(seq) OVER (PARTITION BY id, age) THEN 'mapState-' || CAST(age AS VARCHAR) END AS stored
FROM student_records WHERE age IS NOT NULL
