-- Per shop, non-null amounts in ascending order with their positions.
SELECT shop_id, row_number() OVER (PARTITION BY shop_id ORDER BY amount_cents) AS position, amount_cents
FROM app_ledger WHERE amount_cents IS NOT NULL
