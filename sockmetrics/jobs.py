"""Batch jobs: each takes a session and a folder of Parquet tables.

Tables used: ``sale_events`` and ``purchase_events`` (landed log rows),
``catalog_feed`` (landed catalog records), ``socks`` (product table),
``sock_suppliers`` (supplier table) and ``metric_results`` (results table).
Every job reads the whole tables; nothing is sampled or capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sockmetrics.operators import decode as D
from sockmetrics.operators import ledger as L
from sockmetrics.operators import repair as RP
from sockmetrics.plans import catalog_prices as CP
from sockmetrics.plans import hourly as H
from sockmetrics.plans import lots as LO
from sockmetrics.plans import metrics as M
from sockmetrics.plans import results as R
from sockmetrics.plans import stock as ST
from sockmetrics.plans import temporal as T
from sockmetrics.plans import user_aggregate as UA
from sockmetrics.session import checkpoint_root, configure, work_path
from sockmetrics.sources import catalog as C
from sockmetrics.sources import dealt_table as DT
from sockmetrics.sources import results_table as RT
from sockmetrics.sources import topics as TP
from sockmetrics.sources.logs import RECORD_ID, read_log, read_table, table_path
from sockmetrics.streaming import inputs as SO
from sockmetrics.streaming import live_history as LH
from sockmetrics.streaming import live_totals as LT
from sockmetrics.streaming import queries as SQ
from sockmetrics.streaming import record_batches as RB
from sockmetrics.streaming import service as SV
from sockmetrics.streaming.catalog_poll import CATALOG_TOPIC

SALES = "sale_events"
PURCHASES = "purchase_events"
CATALOG = "catalog_feed"
SOCKS = "socks"
SUPPLIERS = "sock_suppliers"
RESULTS = "metric_results"


def raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, SALES))


def raw_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, PURCHASES))


def ledger(spark: SparkSession, tables_dir: str, until=None) -> DataFrame:
    """The typed ledger of both logs; with ``until``, only records with ts at or
    before it.  The time cut is applied to the raw scan, where Parquet can skip
    row groups by their ts statistics; copies of a record share its ts, so
    cutting before de-duplication keeps or drops all copies together."""
    configure(spark)
    sales, purchases = raw_sales(spark, tables_dir), raw_purchases(spark, tables_dir)
    if until is not None:
        cut = F.col("ts") <= F.lit(until).cast("timestamp")
        sales, purchases = sales.where(cut), purchases.where(cut)
    return L.build_ledger(D.decode_sales(sales), D.decode_purchases(purchases))


def shared_ledger(spark: SparkSession, tables_dir: str, until=None, columns=L.LEDGER_COLUMNS, kind: str | None = None) -> DataFrame:
    """The ledger written once to the checkpoint folder, for jobs that read it many times.

    Such jobs would otherwise scan and decode both logs once per branch.  The
    checkpoint also cuts the lineage, so a lost executor never forces the raw
    logs to be decoded again.  Only the named columns are written, and with
    ``kind`` only the log of that kind is read.
    """
    checkpoint_root(spark)
    rows = ledger(spark, tables_dir, until)
    if kind:
        rows = rows.where(F.col("kind") == F.lit(kind))
    return rows.select(*columns).checkpoint(eager=True)


#: What running values need of the ledger: its order and the amounts.
ORDERED_AMOUNTS = ["kind", "kafka_partition", "seq", "ts", "amount"]


# Ingest.


def decode_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return D.decode_sales(raw_sales(spark, tables_dir))


def decode_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return D.decode_purchases(raw_purchases(spark, tables_dir))


def rejected_events(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write the invalid records of both logs to the new folder ``quarantine`` and return them."""
    configure(spark)
    path = quarantine or work_path(spark, "quarantine")
    D.rejected_events(raw_sales(spark, tables_dir), raw_purchases(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def replay_rejected(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Ledger rows of the rejected records that can be repaired; the others go to the new folder ``quarantine``."""
    products = catalog_snapshot(spark, tables_dir)
    logs = {D.SALE: raw_sales(spark, tables_dir), D.PURCHASE: raw_purchases(spark, tables_dir)}
    checkpoint_root(spark)
    found = L.build_ledger(*[RP.repaired_events(raw, spec, products) for spec, raw in logs.items()]).checkpoint()
    topics = F.create_map(*[F.lit(x) for pair in TP.EVENT_TOPICS.items() for x in pair])
    repaired = found.select(topics[F.col("kind")].alias("topic"), "kafka_partition", F.col("seq").alias("kafka_offset"))
    rejected = D.rejected_events(*logs.values())
    rejected.join(repaired, RECORD_ID, "left_anti").select(*rejected.columns).write.parquet(quarantine or work_path(spark, "quarantine"))
    return found


def build_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger(spark, tables_dir)


# Per-event, totals and groups.


def revenue_per_sale(spark, tables_dir):
    return M.revenue_per_sale(ledger(spark, tables_dir))


def expense_per_purchase(spark, tables_dir):
    return M.expense_per_purchase(ledger(spark, tables_dir))


def total_revenue(spark, tables_dir):
    return M.total_revenue(ledger(spark, tables_dir))


def total_expenses(spark, tables_dir):
    return M.total_expenses(ledger(spark, tables_dir))


def total_profit(spark, tables_dir):
    return M.total_profit(ledger(spark, tables_dir))


def avg_purchase(spark, tables_dir):
    return M.avg_purchase(ledger(spark, tables_dir))


def purchase_count(spark, tables_dir):
    return M.purchase_count(ledger(spark, tables_dir))


def avg_purchase_by_type(spark, tables_dir):
    return M.avg_purchase_by_type(ledger(spark, tables_dir))


def revenue_by_type(spark, tables_dir):
    return M.revenue_by_type(ledger(spark, tables_dir))


def expenses_by_type(spark, tables_dir):
    return M.expenses_by_type(ledger(spark, tables_dir))


def revenue_by_supplier(spark, tables_dir):
    return M.revenue_by_supplier(ledger(spark, tables_dir))


def expenses_by_supplier(spark, tables_dir):
    return M.expenses_by_supplier(ledger(spark, tables_dir))


def profit_by_type(spark, tables_dir):
    return M.profit_by_type(ledger(spark, tables_dir))


def profit_by_type_full(spark, tables_dir):
    return M.profit_by_type_full(ledger(spark, tables_dir))


def profit_by_supplier(spark, tables_dir):
    return M.profit_by_supplier(ledger(spark, tables_dir))


def type_dashboard(spark, tables_dir):
    return M.type_dashboard(ledger(spark, tables_dir))


def top_profit_type(spark, tables_dir):
    return M.top_profit_type(ledger(spark, tables_dir))


def top_profit_supplier(spark, tables_dir):
    return M.top_profit_supplier(ledger(spark, tables_dir), read_table(spark, tables_dir, SUPPLIERS))


# Hourly.


def hourly_revenue(spark, tables_dir):
    return H.hourly_revenue(ledger(spark, tables_dir))


def hourly_expenses(spark, tables_dir):
    return H.hourly_expenses(ledger(spark, tables_dir))


def hourly_profit(spark, tables_dir):
    return H.hourly_profit(ledger(spark, tables_dir))


def hourly_profit_full(spark, tables_dir):
    return H.hourly_profit_full(ledger(spark, tables_dir))


def hourly_revenue_per_item(spark, tables_dir):
    return H.hourly_revenue_per_item(ledger(spark, tables_dir))


def hourly_expenses_per_item(spark, tables_dir):
    return H.hourly_expenses_per_item(ledger(spark, tables_dir))


def hourly_revenue_by_type(spark, tables_dir):
    return H.hourly_revenue_by_type(ledger(spark, tables_dir))


def windowed_totals(spark, tables_dir, minutes: int = H.HOUR_MINUTES):
    return H.windowed_totals(ledger(spark, tables_dir), minutes)


def hourly_revenue_no_grace(spark, tables_dir):
    return H.hourly_revenue_no_grace(shared_ledger(spark, tables_dir, columns=ORDERED_AMOUNTS, kind=L.SALE))


def hourly_expenses_no_grace(spark, tables_dir):
    return H.hourly_expenses_no_grace(shared_ledger(spark, tables_dir, columns=ORDERED_AMOUNTS, kind=L.PURCHASE))


def hourly_profit_no_grace(spark, tables_dir):
    return H.hourly_profit_no_grace(shared_ledger(spark, tables_dir, columns=ORDERED_AMOUNTS))


def late_records(spark, tables_dir):
    return H.late_records(shared_ledger(spark, tables_dir, columns=ORDERED_AMOUNTS))


# Order-dependent.


def latest_per_item(spark, tables_dir):
    return T.latest_per_item(ledger(spark, tables_dir))


def latest_pair_profit(spark, tables_dir):
    return T.latest_pair_profit(ledger(spark, tables_dir))


def profit_per_sale(spark, tables_dir):
    return T.profit_per_sale(shared_ledger(spark, tables_dir, columns=[*ORDERED_AMOUNTS, "item_id", "unit_price"]))


def profit_per_sale_unit_cost(spark, tables_dir):
    return T.profit_per_sale_unit_cost(shared_ledger(spark, tables_dir, columns=[*ORDERED_AMOUNTS, "item_id", "unit_price", "quantity"]))


def total_profit_changelog(spark, tables_dir):
    return T.total_profit_changelog(shared_ledger(spark, tables_dir, columns=[*ORDERED_AMOUNTS, "item_id"]))


def running_metrics(spark, tables_dir):
    return T.running_metrics(shared_ledger(spark, tables_dir, columns=ORDERED_AMOUNTS))


def peak_profit_type(spark, tables_dir):
    return T.peak_profit_type(shared_ledger(spark, tables_dir, columns=[*ORDERED_AMOUNTS, "item_type"]))


def item_profit_report(spark, tables_dir):
    return T.item_profit_report(shared_ledger(spark, tables_dir))


# Published results.


def results_feed(spark, tables_dir):
    return R.results_feed(shared_ledger(spark, tables_dir))


def latest_results(spark, tables_dir):
    return R.latest_results(R.newest_feed(shared_ledger(spark, tables_dir)))


# A point in the middle of the shop's March 2026 logs, used when no time is given.
DEFAULT_AS_OF = "2026-03-16 00:00:00"


def metrics_as_of(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    return R.metrics_as_of(shared_ledger(spark, tables_dir, until=as_of), as_of)


def upsert_results_table(spark, tables_dir, table_path: str | None = None):
    """Upsert this run's latest results into a results table and return it.

    ``table_path`` names the existing table to update in place.  When it is not
    given, the ``metric_results`` table of ``tables_dir`` is first copied to a
    new table under the session's checkpoint folder, and that copy is updated.
    """
    if table_path is None:
        table_path = RT.copy_table(spark, read_table(spark, tables_dir, RESULTS), work_path(spark, "results-table"))
    updates = R.latest_results(R.newest_feed(shared_ledger(spark, tables_dir)))
    return RT.upsert_results(spark, updates, table_path)


def changed_results(spark, tables_dir, table_path: str | None = None):
    """Write only the results that are new or changed to the results table, and list them with the texts they replace.

    ``table_path`` is the table to update, which from then on is read with
    ``dealt_table.read_dealt``.  By default a copy of ``metric_results`` is updated.
    """
    if table_path is None:
        table_path = work_path(spark, "dealt-results")
        DT.deal(spark, read_table(spark, tables_dir, RESULTS).select(*RT.TABLE_COLUMNS), table_path, RT.KEY)
    updates = R.latest_results(R.newest_feed(shared_ledger(spark, tables_dir)))
    changed = RT.changed_results(DT.read_dealt(spark, table_path), updates).checkpoint()
    DT.upsert_dealt(spark, RT.stamped(changed), table_path, RT.KEY, null_keys_match=False)
    return changed


def legacy_results_upsert(spark, tables_dir, table_path: str | None = None):
    """Upsert with the table keyed by requirement_id alone: each published metric
    ends with one row, the last value written to it."""
    if table_path is None:
        table_path = RT.copy_table(spark, read_table(spark, tables_dir, RESULTS), work_path(spark, "legacy-results"))
    updates = R.legacy_results(R.results_feed(shared_ledger(spark, tables_dir)))
    return RT.upsert_results(spark, updates, table_path, key=("requirement_id",))


# Catalog and publishing.


def raw_catalog(spark, tables_dir):
    return read_log(spark, table_path(tables_dir, CATALOG))


def catalog_ingest(spark, tables_dir):
    configure(spark)
    return C.catalog_ingest(raw_catalog(spark, tables_dir))


def catalog_snapshot(spark, tables_dir):
    configure(spark)
    return C.catalog_snapshot(C.catalog_ingest(raw_catalog(spark, tables_dir)))


def delisted_products(spark, tables_dir):
    checkpoint_root(spark)
    return C.delisted_products(catalog_ingest(spark, tables_dir))


def catalog_history(spark, tables_dir):
    configure(spark)
    return C.catalog_history(C.catalog_ingest(raw_catalog(spark, tables_dir)))


def enriched_sales(spark, tables_dir):
    return CP.enriched_sales(decode_sales(spark, tables_dir), catalog_history(spark, tables_dir), read_table(spark, tables_dir, SUPPLIERS))


def resent_records(spark, tables_dir):
    """Records of both logs that were sent twice, which every total counts twice."""
    configure(spark)
    return D.resent_records(raw_sales(spark, tables_dir), D.SALE).unionByName(D.resent_records(raw_purchases(spark, tables_dir), D.PURCHASE))


# Jobs that publish append their records to a topic folder, by default a new one
# under the checkpoint folder, and return what they sent.


def catalog_publish(spark, tables_dir, topic_path: str | None = None):
    """One poll: publish the whole product table to the catalog topic."""
    configure(spark)
    folder = topic_path or work_path(spark, "catalog-topic")
    records = C.catalog_publish(read_table(spark, tables_dir, SOCKS)).withColumn("key", F.lit(None).cast("string"))
    return TP.publish(TP.numbered(records, folder), CATALOG_TOPIC, folder).select("sockid", "value")


def encode_events(spark, tables_dir, topics_path: str | None = None):
    """Publish each typed event to the topic of its kind, under the partition, offset and time it has."""
    configure(spark)
    folder = topics_path or work_path(spark, "event-topics")
    events = TP.encode_events(decode_sales(spark, tables_dir), decode_purchases(spark, tables_dir)).withColumnRenamed("seq", "kafka_offset")
    sales, purchases = (
        TP.publish(events.where(F.col("kind") == kind), topic, f"{folder}/{topic}") for kind, topic in TP.EVENT_TOPICS.items()
    )
    return sales.unionByName(purchases).select("kind", "kafka_partition", F.col("kafka_offset").alias("seq"), "key", "value")


def encode_results(spark, tables_dir, topic_path: str | None = None):
    """Publish every result of the feed to the results topic."""
    folder = topic_path or work_path(spark, "results-topic")
    records = R.encode_results(R.results_feed(shared_ledger(spark, tables_dir)))
    rows = TP.numbered(records.withColumnsRenamed({"record_key": "key", "record_value": "value"}), folder)
    sent = TP.publish(rows, TP.RESULTS_TOPIC, folder)
    return sent.select("requirement_id", "result_key", F.col("key").alias("record_key"), F.col("value").alias("record_value"))


# Stock.


def lot_allocation(spark, tables_dir):
    """Match every pair sold to the lot it was bought in, first in, first out."""
    return LO.lot_allocation(shared_ledger(spark, tables_dir, columns=["kind", "kafka_partition", "seq", "ts", "item_id", "unit_price", "quantity"]))


def stock_levels(spark, tables_dir):
    return ST.stock_levels(shared_ledger(spark, tables_dir, columns=["kind", "kafka_partition", "seq", "ts", "item_id", "quantity"]))


def restock_orders(spark, tables_dir, topic_path: str | None = None):
    """Order what is short, and publish each order to the purchases topic."""
    folder = topic_path or work_path(spark, "restock-topic")
    stock = ST.stock_totals(decode_sales(spark, tables_dir), decode_purchases(spark, tables_dir))
    orders = ST.restock_orders(stock, read_table(spark, tables_dir, SOCKS), read_table(spark, tables_dir, SUPPLIERS))
    records = orders.withColumns({"key": F.col("item_id"), "value": TP.purchase_value()})
    return TP.publish(TP.numbered(records, folder), TP.EVENT_TOPICS["purchase"], folder).select(*orders.columns)


def custom_aggregate(spark, tables_dir, using: UA.UserAggregate = UA.MEAN_AMOUNT):
    """Aggregate the purchases of each type with an aggregate of the user's own; by default their mean amount."""
    checkpoint_root(spark)
    purchases = decode_purchases(spark, tables_dir)
    return UA.aggregate(purchases, "item_type", using)


def revenue_per_buyer(ledger_df: DataFrame) -> DataFrame:
    """Example user metric: revenue and sales per buyer named in the sale records."""
    return (
        ledger_df.where(F.col("kind") == "sale")
        .groupBy("buyer_id")
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("sales"))
    )


def custom_ledger_metric(spark, tables_dir, metric=revenue_per_buyer):
    """Run a user-supplied ``DataFrame -> DataFrame`` metric over the ledger of both logs."""
    return ledger(spark, tables_dir).transform(metric)


# Streaming queries, run over everything available in the logs and stopped.
# Each run writes its result table and checkpoint under a new folder of the
# session's checkpoint root.


def _stream_options(tables_dir: str) -> SO.StreamOptions:
    return SO.StreamOptions(table_path(tables_dir, SALES), table_path(tables_dir, PURCHASES))


def _run(spark, name: str, start) -> str:
    base = work_path(spark, name)
    out = f"{base}/out"
    SQ.run_until_done(start(f"{base}/checkpoint", out))
    return out


def stream_event_values(spark, tables_dir):
    configure(spark)
    opts = _stream_options(tables_dir)
    out = _run(spark, "stream-event-values", lambda ck, out: SQ.start_event_values(spark, opts, out, ck))
    return SQ.read_event_values(spark, out)


def stream_type_totals(spark, tables_dir):
    configure(spark)
    opts = _stream_options(tables_dir)
    out = _run(spark, "stream-type-totals", lambda ck, out: SQ.start_type_totals(spark, opts, out, ck))
    return spark.read.parquet(out)


def stream_hourly_totals(spark, tables_dir):
    configure(spark)
    opts = _stream_options(tables_dir)
    out = _run(spark, "stream-hourly-totals", lambda ck, out: SQ.start_hourly_totals(spark, opts, out, ck))
    return DT.read_dealt(spark, out)


def stream_latest_per_item(spark, tables_dir):
    configure(spark)
    opts = _stream_options(tables_dir)
    out = _run(spark, "stream-latest-per-item", lambda ck, out: SQ.start_latest_items(spark, opts, out, ck))
    return DT.read_dealt(spark, out)


def stream_custom_metric(spark, tables_dir, metric=ST.stock_totals, key=("item_id",)):
    """Run a user-supplied metric of (sales, purchases) over the live streams; by default the stock of each product."""
    opts = _stream_options(tables_dir)
    out = _run(spark, "stream-custom-metric", lambda ck, out: SQ.start_custom_metric(spark, opts, metric, key, out, ck))
    return DT.read_dealt(spark, out)


def catalog_stream_snapshot(spark, tables_dir):
    configure(spark)
    path = table_path(tables_dir, CATALOG)
    out = _run(spark, "catalog-stream-snapshot", lambda ck, out: SQ.start_catalog_snapshot(spark, path, out, ck))
    return DT.read_dealt(spark, out)


def hourly_revenue_watermarked(spark, tables_dir):
    configure(spark)
    opts = _stream_options(tables_dir)
    out = _run(spark, "hourly-revenue-watermarked",
               lambda ck, out: SQ.start_watermarked_hourly_revenue(spark, opts, out, ck))
    return DT.read_dealt(spark, out)


def stream_profit_per_sale(spark, tables_dir):
    configure(spark)
    opts = _stream_options(tables_dir)
    out = _run(spark, "stream-profit-per-sale",
               lambda ck, out: SQ.start_profit_per_sale_as_run(spark, opts, out, ck))
    return SQ.read_profit_per_sale_as_run(spark, out)


def stream_total_profit_changelog(spark, tables_dir):
    configure(spark)
    opts = _stream_options(tables_dir)
    out = _run(spark, "stream-total-profit-changelog",
               lambda ck, out: SQ.start_total_profit_changelog(spark, opts, out, ck))
    return SQ.read_total_profit_changelog(spark, out)


def stream_peak_profit_type(spark, tables_dir):
    configure(spark)
    opts = _stream_options(tables_dir)
    out = _run(spark, "stream-peak-profit-type", lambda ck, out: SQ.start_peak_profit_type(spark, opts, out, ck))
    return SQ.read_peak_profit_type(spark, out)


def _records_run(spark, tables_dir, name: str, step) -> str:
    """Run a step over all new records of both logs; returns the folder of what it wrote."""
    out = work_path(spark, name)
    stream = SO.record_stream(spark, _stream_options(tables_dir))
    SQ.run_until_done(RB.start(stream, step(out), out, f"{out}/checkpoint", SQ.AVAILABLE_NOW, name))
    return out


def stream_log_coverage(spark, tables_dir):
    """Which offsets of each log partition have landed, how often twice, and what is missing."""
    configure(spark)
    out, opts = work_path(spark, "stream-log-coverage"), _stream_options(tables_dir)
    logs = [SO.raw_stream(spark, table_path(tables_dir, name), opts).select(*RECORD_ID) for name in (SALES, PURCHASES, CATALOG)]
    stream = logs[0].unionByName(logs[1]).unionByName(logs[2])
    SQ.run_until_done(RB.start(stream, LT.coverage_step, out, f"{out}/checkpoint", SQ.AVAILABLE_NOW, "log_coverage"))
    return LT.read_coverage(spark, out)


def stream_monitor(spark, tables_dir):
    return LT.read_monitor(spark, _records_run(spark, tables_dir, "stream-monitor", LT.monitor_step))


def stream_pair_profit_total(spark, tables_dir):
    return LT.read_pair_total(spark, _records_run(spark, tables_dir, "stream-pair-total", lambda out: LT.pair_total_step))


def stream_running_metrics(spark, tables_dir):
    return LH.read_running_totals(spark, _records_run(spark, tables_dir, "stream-running-metrics", LH.running_totals_step))


def stream_hourly_revenue_no_grace(spark, tables_dir):
    return LT.read_no_grace_revenue(spark, _records_run(spark, tables_dir, "stream-no-grace", lambda out: LT.no_grace_step))


def stream_sale_profits(spark, tables_dir):
    """Each sale's profit against its product's latest purchase lot, corrected when a purchase arrives late."""
    return LH.read_sale_profits(spark, _records_run(spark, tables_dir, "stream-sale-profits", LH.sale_profits_step))


def _service_run(spark, tables_dir, name: str, table_path_arg: str | None, trigger: dict | None = None):
    configure(spark)
    base = work_path(spark, name)
    if table_path_arg is None:
        table_path_arg = RT.copy_table(spark, read_table(spark, tables_dir, RESULTS), f"{base}/results-table")
    paths = SV.ServicePaths(
        state=f"{base}/state", quarantine=f"{base}/quarantine", results_topic=f"{base}/results-topic",
        results_table=table_path_arg,
    )
    query = SV.start_service(spark, _stream_options(tables_dir), paths, f"{base}/checkpoint", trigger)
    SQ.run_until_done(query)
    return DT.read_dealt(spark, table_path_arg)


def shop_metrics_service(spark, tables_dir, table_path: str | None = None):
    """Run the metrics service over everything available in both logs, then stop."""
    return _service_run(spark, tables_dir, "shop-metrics-service", table_path)


def history_backfill(spark, tables_dir, table_path: str | None = None):
    """Process the whole retained history of both logs once and bring the results table up to date."""
    return _service_run(spark, tables_dir, "history-backfill", table_path, {"availableNow": True})
