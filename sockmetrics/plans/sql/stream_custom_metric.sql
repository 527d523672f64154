-- Stock of each product.
SELECT item_id,
  CAST(coalesce(sum(quantity) FILTER (kind = 'purchase'), 0) AS BIGINT) AS units_bought,
  CAST(coalesce(sum(quantity) FILTER (kind = 'sale'), 0) AS BIGINT) AS units_sold,
  units_bought - units_sold AS stock
FROM ledger GROUP BY item_id
