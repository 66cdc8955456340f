"""Expected SQL for the queries whose result SQL can state.

The SQL (DuckDB dialect) lives beside the query code in
:mod:`vigil.plans.expected_sql`; the tests compare each query with it.
"""

from __future__ import annotations

from vigil.plans.expected_sql import EXPECTED_SQL


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for DuckDB with the tables registered as views under their names."""
    return dict(EXPECTED_SQL)
