-- Creations directly followed by 'pay' within 5 s (exclusive); no next event in time means a timeout.
WITH o AS (
  SELECT *, lead(ts) OVER w AS nts, lead(action) OVER w AS nact, lead(event_id) OVER w AS nid
  FROM order_log WINDOW w AS (PARTITION BY order_id ORDER BY ts, event_id)
)
SELECT order_id, event_id AS create_event_id, epoch_ms(ts) AS create_ts,
       CASE WHEN nts IS NOT NULL AND nts < ts + 5000 THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN nts IS NOT NULL AND nts < ts + 5000 THEN epoch_ms(nts) ELSE epoch_ms(ts + 5000) END AS end_ts,
       CASE WHEN nts IS NOT NULL AND nts < ts + 5000 THEN nid END AS pay_event_id
FROM o
WHERE action = 'create' AND (nts IS NULL OR nts >= ts + 5000 OR nact = 'pay')
