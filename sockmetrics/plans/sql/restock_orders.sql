-- An order of the missing units for each listed product that is short.
, short AS (
  SELECT item_id, CAST(sum(CASE kind WHEN 'sale' THEN quantity ELSE -quantity END) AS BIGINT) AS quantity
  FROM ledger GROUP BY item_id HAVING quantity > 0
)
SELECT item_id, quantity, coalesce(price, 0.0) AS unit_price, coalesce(price, 0.0) * quantity AS amount,
  coalesce(p.supplierid, '') AS supplier_id, coalesce(type, '') AS item_type, name AS supplier_name, contact_info
FROM short JOIN socks p ON sockid = item_id LEFT JOIN sock_suppliers s ON s.supplierid = p.supplierid
