WITH k AS (SELECT user_name, seq, url, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS k FROM click_events),
     ends AS (SELECT user_name, k AS kk FROM k WHERE k % 10 = 0)
SELECT e.user_name, e.kk AS k, min(k.seq) AS first_seq, max(k.seq) AS last_seq, count(*) AS clicks,
       count(DISTINCT k.url) AS urls
FROM ends e JOIN k ON k.user_name = e.user_name AND k.k BETWEEN e.kk - 99 AND e.kk
GROUP BY e.user_name, e.kk
