"""Reference SQL, written for DuckDB over the tables registered as views under their own names.

Each file states what one job returns in plain SQL; the tests run it beside the
Spark job on the same tables and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
