"""End-to-end jobs and the query functions that expose their results.

Each module covers one job: ``transactions`` (feed deliveries into the daily
fact), ``dimensions`` (snapshot archives into history-keeping dimensions),
``optins`` (opt-in rule files into agency x vendor state), ``reseller`` (the
reseller impressions extract) and ``shopping`` (per-carrier shopping
extracts). The ``sql`` folder holds DuckDB statements that state independently
what several queries return; the tests compare the Spark results with them.
"""

from __future__ import annotations

from importlib import resources


# Statement prefixes shared by several statements (not queries of their own).
SQL_PREFIXES = ("reseller_chain", "optin_chain", "campaign_chain", "current_feed_rows", "manifest_names", "shopping_day")


def reference_sql(name: str) -> str:
    """The DuckDB statement for query ``name``, with shared prefixes filled in."""
    folder = resources.files(__package__) / "sql"
    text = (folder / f"{name}.sql").read_text()
    for prefix in SQL_PREFIXES:
        marker = "{" + prefix + "}"
        if marker in text:
            text = text.replace(marker, (folder / f"{prefix}.sql").read_text())
    return text


def reference_sql_names() -> list[str]:
    """Names of the queries that have a DuckDB statement."""
    folder = resources.files(__package__) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] not in SQL_PREFIXES)
