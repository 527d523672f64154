SELECT count(*) AS purchase_count FROM ledger WHERE kind = 'purchase'
