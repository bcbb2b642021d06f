WITH w AS (SELECT seq, epoch_ms(ts) AS ms, max(epoch_ms(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm FROM click_events)
SELECT seq, make_timestamp(wm * 1000) AS wm, CASE WHEN ms IS NULL THEN NULL WHEN wm IS NULL THEN false ELSE ms <= wm END AS behind,
       wm - ms AS lag_ms FROM w
