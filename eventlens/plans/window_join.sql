-- App and bank entries of one transaction in the same 10 s window.
SELECT a.txn_id, a.entry_id AS app_entry_id, b.entry_id AS bank_entry_id, epoch_ms(a.ts) AS app_ts, epoch_ms(b.ts) AS bank_ts,
       a.amount_cents AS app_cents, b.amount_cents AS bank_cents, epoch_ms(a.ts // 10000 * 10000) AS window_start
FROM app_ledger a JOIN bank_ledger b ON a.txn_id = b.txn_id AND a.ts // 10000 = b.ts // 10000
