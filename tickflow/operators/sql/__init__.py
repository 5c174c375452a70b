"""DuckDB SQL stating what several operators compute, used to test them.

Each file reads views named after the stored tables and returns exactly the
columns of its operator; the test suite runs both and compares the rows.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def read(name: str) -> str:
    """The statement of ``name``; ``{{other}}`` inside it stands for the statement of ``other``."""
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: read(m.group(1)), text)
