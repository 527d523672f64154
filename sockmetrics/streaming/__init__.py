"""Structured Streaming forms of the metrics, and the metrics service.

Streams read the landed logs (or Kafka, through ``sources.logs.from_kafka``)
from their first record, decode them with the batch decoder, drop copies of a
record within a watermark, and keep keyed result tables current through
idempotent per-micro-batch upserts.  Every query keeps its progress and state
in its own checkpoint folder, so a stopped query restarts where it left off
and a replayed micro-batch writes the same rows again.
"""
