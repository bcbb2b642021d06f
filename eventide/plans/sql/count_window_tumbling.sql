WITH k AS (SELECT user_name, seq, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS k FROM click_events)
SELECT user_name, (k - 1) // 100 AS block, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS clicks
FROM k GROUP BY 1, 2 HAVING count(*) = 100
