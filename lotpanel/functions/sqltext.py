"""DuckDB SQL fragments that state the same column rules as the Spark expressions.

They let each query carry an independent SQL statement of what it returns, which the
test-suite runs in DuckDB over the same Parquet tables and compares with Spark.
"""

from __future__ import annotations

from lotpanel.functions.clusters import DEFAULT_CLUSTER, DEPT_CLUSTER_RULES
from lotpanel.functions.periods import CALENDAR
from lotpanel.functions.text import WHITESPACE

WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def strip(expr: str) -> str:
    return f"trim({expr}, {WS})"


def parse_num(expr: str) -> str:
    s = strip(expr)
    return f"(CASE WHEN regexp_matches({s}, '^[0-9]+(\\.[0-9]+)?$') THEN CAST({s} AS DOUBLE) END)"


def ordinal(expr: str) -> str:
    whens = " ".join(f"WHEN '{c}' THEN {i + 1}" for i, c in enumerate(CALENDAR))
    return f"(CASE {expr} {whens} END)"


def cluster(expr: str) -> str:
    s = strip(expr)
    parts = []
    for kws, label in DEPT_CLUSTER_RULES:
        cond = " OR ".join(f"contains({s}, '{k}')" for k in kws)
        parts.append(f"WHEN coalesce({cond}, false) THEN '{label}'")
    return f"(CASE {' '.join(parts)} ELSE '{DEFAULT_CLUSTER}' END)"
