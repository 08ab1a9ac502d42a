"""Reference implementations of the queries in plain DuckDB SQL.

The statements are written for clarity rather than speed, and the tests compare them with the Spark
queries. Each is stored in the ``sql`` directory next to its query. A ``{{ name }}`` placeholder
expands to the common table expressions in ``framewise/sql/<name>.sql``.
"""

import re
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable


def _expand_includes(file: Traversable) -> str:
    include_dir = resources.files("framewise") / "sql"
    text = file.read_text().rstrip()
    return re.sub(
        r"\{\{ (\w+) \}\}",
        lambda match: _expand_includes(include_dir / f"{match[1]}.sql"),
        text,
    )


def load_plain_sql(query: Callable) -> str | None:
    """Load the reference SQL for a ``queries`` function, or None if it has no SQL equivalent."""
    file = resources.files(query.__module__) / "sql" / f"{query.__name__}.sql"
    return _expand_includes(file) if file.is_file() else None
