WITH w AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p FROM click_events)
SELECT seq, p AS prev_max_ts, CASE WHEN ts IS NULL THEN NULL WHEN p IS NULL THEN false ELSE ts < p END AS out_of_order FROM w
