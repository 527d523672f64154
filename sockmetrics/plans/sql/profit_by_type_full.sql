SELECT item_type,
       coalesce(sum(amount) FILTER (WHERE kind = 'sale'), 0) AS revenue,
       coalesce(sum(amount) FILTER (WHERE kind = 'purchase'), 0) AS expenses,
       coalesce(sum(amount) FILTER (WHERE kind = 'sale'), 0)
         - coalesce(sum(amount) FILTER (WHERE kind = 'purchase'), 0) AS profit
FROM ledger GROUP BY item_type
