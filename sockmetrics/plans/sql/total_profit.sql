SELECT sum(CASE WHEN kind = 'sale' THEN amount ELSE -amount END) AS total_profit FROM ledger HAVING count(*) > 0
