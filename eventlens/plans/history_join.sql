-- Every app entry with every bank entry of the same transaction.
SELECT a.txn_id, a.entry_id AS app_entry_id, b.entry_id AS bank_entry_id, epoch_ms(a.ts) AS app_ts, epoch_ms(b.ts) AS bank_ts,
       a.amount_cents AS app_cents, b.amount_cents AS bank_cents
FROM app_ledger a JOIN bank_ledger b ON a.txn_id = b.txn_id
