"""Reference SQL (DuckDB dialect) stating what each metric returns.

Each ``<name>.sql`` file is the body of one query over a ``ledger`` relation;
``ledger.sql`` builds that relation from the raw tables (``sale_events``,
``purchase_events``) with plain, unbucketed SQL, and ``catalog.sql`` adds the
relation ``products`` for the queries that name it.  The tests run these in DuckDB
over the same Parquet tables and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Streaming queries whose final result is, by design, the result of a batch query.
SAME_AS = {
    "stream_hourly_totals": "hourly_profit_full",
    "stream_type_totals": "type_dashboard",
    "stream_latest_per_item": "latest_per_item",
    "catalog_stream_snapshot": "catalog_snapshot",
    "stream_running_metrics": "running_metrics",
    "stream_hourly_revenue_no_grace": "hourly_revenue_no_grace",
    "stream_sale_profits": "profit_per_sale",
}


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted([p.stem for p in _HERE.glob("*.sql") if p.stem not in ("ledger", "catalog")] + list(SAME_AS))


def load(name: str) -> str:
    """Full reference SQL of one query: the ledger definition, then its body."""
    body = (_HERE / f"{SAME_AS.get(name, name)}.sql").read_text()
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))
    if code.lstrip().upper().startswith("WITH"):
        return body
    catalog = (_HERE / "catalog.sql").read_text() if "products" in code else ""
    return (_HERE / "ledger.sql").read_text() + catalog + "\n" + body
