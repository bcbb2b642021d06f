WITH t AS (SELECT seq, url, epoch_ms(arrival_ts) AS ms FROM click_events WHERE url IS NOT NULL),
     tm AS (SELECT DISTINCT url, ms + 10000 AS timer FROM t)
SELECT url, make_timestamp(timer * 1000) AS timer_ts, (SELECT min(seq) FROM t WHERE t.ms >= tm.timer) AS fired_at_seq FROM tm
