-- Per shop: min, max, sum, count and truncated mean of non-null amounts.
SELECT shop_id, min(amount_cents) AS min_cents, max(amount_cents) AS max_cents, sum(amount_cents)::BIGINT AS sum_cents,
       count(amount_cents) AS n,
       CASE WHEN count(amount_cents) > 0 THEN trunc(sum(amount_cents) / count(amount_cents))::BIGINT END AS mean_cents
FROM app_ledger GROUP BY shop_id
