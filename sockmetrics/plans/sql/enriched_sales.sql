-- Each sale beside the newest catalog record of its product at that time.
, polls AS (
  SELECT sock_id, ts, arg_max((item_type, price, supplier_id), (kafka_partition, kafka_offset)) AS entry
  FROM products WHERE sock_id <> '' GROUP BY ALL
), priced AS (
  SELECT s.*, p.entry[1] AS catalog_type, p.entry[2] AS catalog_price, p.entry[3] AS catalog_supplier_id
  FROM sales s ASOF LEFT JOIN polls p ON s.item_id = p.sock_id AND s.ts >= p.ts
)
SELECT kafka_partition, seq, ts, item_id, supplier_id, unit_price, quantity, amount, catalog_type, catalog_price, catalog_supplier_id,
  unit_price - catalog_price AS markup, name AS supplier_name
FROM priced LEFT JOIN sock_suppliers ON supplierid = supplier_id
