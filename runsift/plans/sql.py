"""Load the DuckDB reference statements stored alongside the named queries."""

from __future__ import annotations

import re
from pathlib import Path


def load_duckdb_sql(name: str) -> str:
    """Load ``NAME.sql`` with includes expanded, ready to run on views named after the datasets."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return expand_includes(path.read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    """Replace each ``{{NAME}}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_duckdb_sql(match[1])})", statement
    )
