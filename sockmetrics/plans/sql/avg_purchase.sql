SELECT avg(amount) AS avg_purchase FROM ledger WHERE kind = 'purchase' HAVING count(*) > 0
