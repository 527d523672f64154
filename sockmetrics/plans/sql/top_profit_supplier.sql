, r AS (SELECT supplier_id, sum(amount) AS revenue FROM ledger WHERE kind = 'sale' GROUP BY supplier_id),
  e AS (SELECT supplier_id, sum(amount) AS expenses FROM ledger WHERE kind = 'purchase' GROUP BY supplier_id),
  best AS (
    SELECT r.supplier_id, revenue - expenses AS profit
    FROM r JOIN e ON r.supplier_id = e.supplier_id
    ORDER BY profit DESC, r.supplier_id COLLATE "C" ASC
    LIMIT 1
  )
SELECT best.supplier_id, s.name, best.profit
FROM best LEFT JOIN sock_suppliers s ON s.supplierid = best.supplier_id
