SELECT supplier_id, sum(amount) AS revenue, count(*) AS sales
FROM ledger WHERE kind = 'sale' GROUP BY supplier_id
