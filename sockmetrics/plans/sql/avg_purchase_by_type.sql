SELECT item_type, avg(amount) AS avg_purchase, count(*) AS purchases
FROM ledger WHERE kind = 'purchase' GROUP BY item_type
