"""Runs a step over each micro-batch's new records, whatever lands again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sockmetrics.operators.ledger import LEDGER_COLUMNS
from sockmetrics.streaming.seen import new_records
from sockmetrics.streaming.state_tables import StateTables

Step = Callable[[DataFrame, StateTables], None]


def ledger_rows(records: DataFrame) -> DataFrame:
    """The ledger rows of the valid records of ``record_stream``."""
    return records.where("valid").withColumns({
        "seq": F.col("kafka_offset"), "item_id": F.col("key"), "amount": F.col("unit_price") * F.col("quantity")}).select(*LEDGER_COLUMNS)


def run_step(step: Step, root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: ``step(new records, state tables under root)``.

    A replayed micro-batch starts from the same state and has the same new
    records, so a step that overwrites its own output counts nothing twice.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        state = StateTables(batch.sparkSession, f"{root.rstrip('/')}/state", batch_id)
        batch = batch.persist()
        records = new_records(batch, state).persist()
        try:
            step(records, state)
        finally:
            records.unpersist()
            batch.unpersist()

    return run


def start(stream: DataFrame, step: Step, root: str, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    return (
        stream.writeStream.queryName(name).foreachBatch(run_step(step, root))
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )
