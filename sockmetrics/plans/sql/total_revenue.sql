SELECT sum(amount) AS total_revenue FROM ledger WHERE kind = 'sale' HAVING count(*) > 0
