"""Reference SQL of the batch jobs, for DuckDB over the recorded tables.

Each ``sql/<job>.sql`` file continues the WITH list of
``sql/decoded_feeds.sql``, which decodes the payloads with DuckDB's own JSON
functions and rebuilds the silver views. The SQL states what a job returns
in a second engine; tests compare the two.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "decoded_feeds"


def names() -> list[str]:
    files = resources.files("fleetflow.plans").joinpath("sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name[:-4] != PRELUDE)


def _read(name: str) -> str:
    return resources.files("fleetflow.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """Standalone DuckDB SQL for job ``name`` over views gps_feed, ride_feed, zones."""
    body = _read(name).strip()
    sep = "\n" if body.startswith(",") else ",\nq__ AS (SELECT 1)\n"
    return _read(PRELUDE).rstrip() + sep + body
