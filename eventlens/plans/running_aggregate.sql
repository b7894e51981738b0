-- After each entry, its shop's running statistics in (ts, entry_id) order.
WITH r AS (
  SELECT entry_id, shop_id, ts,
         min(amount_cents) OVER w AS mn, max(amount_cents) OVER w AS mx, sum(amount_cents) OVER w AS sm,
         count(amount_cents) OVER w AS n
  FROM app_ledger
  WINDOW w AS (PARTITION BY shop_id ORDER BY ts, entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT entry_id, shop_id, epoch_ms(ts) AS ts, mn AS min_cents, mx AS max_cents, sm::BIGINT AS sum_cents, n,
       CASE WHEN n > 0 THEN trunc(sm / n)::BIGINT END AS mean_cents
FROM r
