"""DuckDB SQL that states the expected result of a query, one ``sql/<query>.sql`` file each.

The SQL reads the same tables as the jobs, registered as views under their
table names (``establishments``, ``companies``, ``metric_events``, ...). Tests
compare each job's result with its SQL; queries whose result is approximate,
timing-dependent or needs archive decompression have no file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
