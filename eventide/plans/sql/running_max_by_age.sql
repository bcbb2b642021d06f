SELECT s.seq, s.id, b.seq AS best_seq, b.name, b.age FROM student_records s
LEFT JOIN LATERAL (SELECT seq, name, age FROM student_records t
                   WHERE t.id = s.id AND t.seq <= s.seq AND t.age IS NOT NULL
                   ORDER BY -t.age, t.seq LIMIT 1) b ON true
