"""Jobs over a data directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the stored tables as ``<name>.parquet``.  Jobs that write
(ingests, upserts, quarantine) put their output in a fresh folder under the
shared checkpoint directory and return the table as written.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """SQL text that states the result of a job over the stored tables (for tests)."""
    return resources.files("slabstat.plans").joinpath("sql", f"{name}.sql").read_text()
