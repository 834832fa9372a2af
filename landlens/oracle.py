"""Independent SQL statements of what some jobs compute (DuckDB dialect).

Each statement sits in a .sql file beside the code of its job (in
landlens/operators or landlens/sources), named after the job. It reads the
tables under their names (listings, listing_messages, listing_cards,
econ_indicators). Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("landlens.operators", "landlens.sources", "landlens.streaming")


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every statement beside the job code."""
    out = {}
    for pkg in SQL_PACKAGES:
        for item in resources.files(pkg).iterdir():
            if item.name.endswith(".sql"):
                out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
