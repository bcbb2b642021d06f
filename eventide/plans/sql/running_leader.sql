WITH n AS (SELECT seq, id, count(*) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS n FROM student_records),
     l AS (SELECT seq, max({'n': n, 's': seq, 'i': id}) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS b FROM n)
SELECT seq, b.i AS leader_id, b.n AS leader_count FROM l
