SELECT supplier_id, sum(amount) AS expenses, count(*) AS purchases
FROM ledger WHERE kind = 'purchase' GROUP BY supplier_id
