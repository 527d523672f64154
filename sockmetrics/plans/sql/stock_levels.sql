-- Stock of each product, its lowest level and when it first ran short.
, levels AS (
  SELECT *, sum(CASE kind WHEN 'purchase' THEN quantity ELSE -quantity END)
    OVER (PARTITION BY item_id ORDER BY ts, kr, kafka_partition, seq ROWS UNBOUNDED PRECEDING) AS level
  FROM ledger
)
SELECT item_id,
  CAST(coalesce(sum(quantity) FILTER (kind = 'purchase'), 0) AS BIGINT) AS units_bought,
  CAST(coalesce(sum(quantity) FILTER (kind = 'sale'), 0) AS BIGINT) AS units_sold,
  units_bought - units_sold AS stock, CAST(min(level) AS BIGINT) AS lowest_stock,
  arg_min(ts, (ts, kr, kafka_partition, seq)) FILTER (level < 0) AS first_short_at
FROM levels GROUP BY item_id
