"""DuckDB statements of what some jobs return, used to check them.

Each ``<name>.sql`` beside the jobs states the result of the job ``name``
over the tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file beside the jobs."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
