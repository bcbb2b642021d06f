SELECT seq, 0 AS pos, coalesce(CAST(id AS VARCHAR), 'null') AS value FROM student_records
UNION ALL SELECT seq, 1, coalesce(name, 'null') FROM student_records
UNION ALL SELECT seq, 2, coalesce(CAST(age AS VARCHAR), 'null') FROM student_records
