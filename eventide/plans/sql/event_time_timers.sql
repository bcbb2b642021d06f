WITH t AS (SELECT seq, user_name, epoch_ms(ts) AS ms FROM click_events WHERE ts IS NOT NULL),
     p AS (SELECT seq, max(ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS pm FROM t),
     tm AS (SELECT user_name, ms + 10000 AS timer, min(seq) AS set_by FROM t GROUP BY 1, 2)
SELECT user_name, make_timestamp(timer * 1000) AS timer_ts,
       (SELECT min(p.seq) FROM p WHERE p.seq >= tm.set_by AND p.pm - 1 >= tm.timer) AS fired_after_seq
FROM tm
