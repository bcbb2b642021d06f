WITH p AS (SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR age IS DISTINCT FROM lag(age) OVER w AS opens
           FROM student_records WINDOW w AS (PARTITION BY id ORDER BY seq)),
     v AS (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY seq) AS version FROM p),
     g AS (SELECT id, version, arg_min(row(name), seq)[1] AS name, arg_min(row(age), seq)[1] AS age, min(seq) AS from_seq, count(*) AS records
           FROM v GROUP BY 1, 2)
SELECT id, version, name, age, from_seq, lead(from_seq) OVER (PARTITION BY id ORDER BY version) AS to_seq, records FROM g
