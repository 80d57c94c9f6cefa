"""Reference SQL of the jobs whose result can be stated exactly.

Each ``sql/<job>.sql`` file is a DuckDB query over views named as the tables
(``tracking_log``, ``scoring_log``, ``member_probs``, ...). Tests run it next
to the Spark job and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
