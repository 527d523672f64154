SELECT sum(amount) AS total_expenses FROM ledger WHERE kind = 'purchase' HAVING count(*) > 0
