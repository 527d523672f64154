-- Versions of each product and when each held.
, polls AS (
  SELECT DISTINCT ON (sock_id, ts) * FROM products WHERE sock_id <> '' ORDER BY sock_id, ts, kafka_partition DESC, kafka_offset DESC
), compared AS (
  SELECT *, lag((item_type, price, supplier_id)) OVER (PARTITION BY sock_id ORDER BY ts) AS before FROM polls
)
SELECT sock_id, item_type, price, supplier_id, ts AS valid_from, lead(ts) OVER (PARTITION BY sock_id ORDER BY ts) AS valid_to
FROM compared WHERE before IS DISTINCT FROM (item_type, price, supplier_id)
