"""Reference SQL kept beside the operators it states.

Each ``.sql`` file states, in plain SQL over tables registered under their
names, what one operator returns for its default parameters. The tests run
the file on DuckDB and compare it with the Spark operator.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` in a feedwatch subpackage."""
    return resources.files(f"feedwatch.{package}").joinpath(f"{name}.sql").read_text(encoding="utf-8")
