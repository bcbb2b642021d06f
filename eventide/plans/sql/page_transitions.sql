WITH c AS (SELECT user_name, url, epoch_ms(ts) AS ms, min(seq) AS seq FROM click_events
           WHERE ts IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2, 3),
     n AS (SELECT user_name, url AS from_url, lead(url) OVER w AS to_url, lead(ms) OVER w - ms AS wait
           FROM c WINDOW w AS (PARTITION BY user_name ORDER BY ms, seq)),
     p AS (SELECT from_url, to_url, count(*) AS transitions, count(DISTINCT user_name) AS users
           FROM n WHERE wait <= 1800000 GROUP BY 1, 2)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_url) AS share FROM p
