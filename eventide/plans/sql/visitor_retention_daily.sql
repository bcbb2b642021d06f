WITH d AS (SELECT DISTINCT user_name, CAST(ts AS DATE) AS day FROM click_events WHERE ts IS NOT NULL),
     f AS (SELECT user_name, min(day) AS first_day FROM d GROUP BY 1),
     c AS (SELECT first_day, count(*) AS cohort FROM f GROUP BY 1)
SELECT first_day, CAST(day - first_day AS INT) AS days_later, any_value(cohort) AS cohort,
       count(*) AS visitors, count(*) / any_value(cohort) AS share
FROM d JOIN f USING (user_name) JOIN c USING (first_day) GROUP BY 1, 2
