, r AS (SELECT item_type, sum(amount) AS revenue FROM ledger WHERE kind = 'sale' GROUP BY item_type),
  e AS (SELECT item_type, sum(amount) AS expenses FROM ledger WHERE kind = 'purchase' GROUP BY item_type)
SELECT r.item_type, revenue, expenses, revenue - expenses AS profit
FROM r JOIN e ON r.item_type = e.item_type
