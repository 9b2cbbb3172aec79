"""Reference SQL kept beside the plans it describes.

Some queries have a second, independent statement of their result written as
plain SQL over the tables (registered as views under their own names). The
``.sql`` files live in the package folder of the module that builds the
query, named after the query; the test suite runs them in DuckDB and
compares the rows with the Spark result.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("mailyield.plans", "mailyield.operators", "mailyield.sources", "mailyield.streaming")


def reference_sql() -> dict[str, str]:
    """All reference statements by query name."""
    found: dict[str, str] = {}
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return found
