SELECT item_type,
       count(*) FILTER (WHERE kind = 'sale') AS sales,
       count(*) FILTER (WHERE kind = 'purchase') AS purchases,
       coalesce(sum(amount) FILTER (WHERE kind = 'sale'), 0) AS revenue,
       coalesce(sum(amount) FILTER (WHERE kind = 'purchase'), 0) AS expenses,
       coalesce(sum(amount) FILTER (WHERE kind = 'sale'), 0)
         - coalesce(sum(amount) FILTER (WHERE kind = 'purchase'), 0) AS profit,
       sum(amount) FILTER (WHERE kind = 'purchase') / nullif(count(*) FILTER (WHERE kind = 'purchase'), 0) AS avg_purchase
FROM ledger GROUP BY item_type
