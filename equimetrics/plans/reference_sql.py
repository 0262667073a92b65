"""Reference SQL that states what some jobs return, for checking them with DuckDB.

Each ``sql/<name>.sql`` file is plain SQL over the raw tables registered as
views under their own names.  A file may embed another one as a subquery
with a ``{name}`` placeholder.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def names() -> list[str]:
    folder = resources.files("equimetrics.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL text of ``name`` with embedded queries expanded."""
    text = (resources.files("equimetrics.plans") / "sql" / f"{name}.sql").read_text()
    return _PLACEHOLDER.sub(lambda m: load(m.group(1)), text)
