-- Every payment, and every creation without a payment in [ts, ts + 5 s].
SELECT event_id, order_id, 'paid' AS status, epoch_ms(ts) AS at FROM order_log WHERE action = 'pay'
UNION ALL
SELECT c.event_id, c.order_id, 'timeout', epoch_ms(c.ts + 5000) FROM order_log c
WHERE c.action = 'create' AND NOT EXISTS (
  SELECT 1 FROM order_log p WHERE p.action = 'pay' AND p.order_id = c.order_id AND p.ts BETWEEN c.ts AND c.ts + 5000)
