"""DuckDB SQL stating what some jobs return, over the same tables
registered as views under their names. Each statement lives beside the code
of its job; this module only gathers them."""

from __future__ import annotations
from embedsql.operators.tree import CRAWLER_REPEATS_SQL

ORACLE_SQL: dict[str, str] = {
    "crawler_repeats": CRAWLER_REPEATS_SQL,
}
