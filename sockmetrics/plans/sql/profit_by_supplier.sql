, r AS (SELECT supplier_id, sum(amount) AS revenue FROM ledger WHERE kind = 'sale' GROUP BY supplier_id),
  e AS (SELECT supplier_id, sum(amount) AS expenses FROM ledger WHERE kind = 'purchase' GROUP BY supplier_id)
SELECT r.supplier_id, revenue, expenses, revenue - expenses AS profit
FROM r JOIN e ON r.supplier_id IS NOT DISTINCT FROM e.supplier_id
