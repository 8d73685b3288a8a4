"""Reference SQL of the queries, for checking the Spark plans against an independent engine.

Each query has its own file in ``sql/`` named after the query; ``clean_layer.sql`` holds the
clean tables and the star schema as common table expressions over the raw tables
(``shop_orders``, ``shop_order_items``, ...). ``reference_sql(name)`` returns one complete
statement. The statements use DuckDB's dialect and state results plainly, without the
pre-aggregation and broadcast choices of the Spark plans.
"""

from __future__ import annotations

from importlib import resources

_SQL_DIR = "sql"
_PRELUDE = "clean_layer"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(_SQL_DIR, f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files(__package__).joinpath(_SQL_DIR)
    return sorted(
        p.name[: -len(".sql")] for p in folder.iterdir()
        if p.name.endswith(".sql") and p.name != f"{_PRELUDE}.sql"
    )


def reference_sql(name: str) -> str:
    """One statement computing query ``name`` from the raw tables."""
    prelude = "\n".join(
        line for line in _read(_PRELUDE).splitlines() if not line.lstrip().startswith("--")
    )
    return f"WITH {prelude}\nSELECT * FROM (\n{_read(name).rstrip().rstrip(';')}\n) AS result"


def reference_queries() -> dict[str, str]:
    """Every reference statement by query name."""
    return {name: reference_sql(name) for name in reference_names()}
