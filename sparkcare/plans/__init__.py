"""Job builders. Some jobs are also restated as DuckDB SQL (``<job>.sql``
beside the builders) with default parameters, for cross-checking."""

from __future__ import annotations

from pathlib import Path


def sql_restatements() -> dict[str, str]:
    """Job name -> SQL restating it over views named after the source tables."""
    return {p.stem: p.read_text() for p in sorted(Path(__file__).parent.glob("*.sql"))}
