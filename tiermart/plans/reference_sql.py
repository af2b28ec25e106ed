"""Reference SQL for the warehouse's queries, used to test the Spark plans.

Each query's SQL lives in ``sql/<name>.sql`` as a final ``SELECT`` over the
common table expressions of ``sql/star_schema.sql`` (silver tables, both
dimensions and the fact, computed from the raw feed tables registered
under their own names). The SQL is written for DuckDB and computes every
result on one machine; it states what a query returns, not how the Spark
plan computes it.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

_SQL = resources.files("tiermart.plans") / "sql"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in _SQL.iterdir() if p.name.endswith(".sql") and p.name != "star_schema.sql")


def reference_sql(name: str, as_of: dt.date) -> str:
    """Full SQL text for ``name`` with the run date ``as_of`` filled in."""
    prefix = (_SQL / "star_schema.sql").read_text()
    body = (_SQL / f"{name}.sql").read_text()
    return (prefix + "\n" + body).replace(":as_of", as_of.isoformat())
