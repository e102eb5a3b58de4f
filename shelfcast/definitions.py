"""Independent reference implementations of the jobs in DuckDB SQL over the source tables.

The queries live in the `sql` directories next to the jobs. They favor clarity over performance, and
the tests compare each job's output with its query. A `${name}` placeholder expands to the query of
that name; queries prefixed with an underscore are used only as subqueries.
"""

import re
from importlib.resources import files

_PACKAGES = ("shelfcast.plans", "shelfcast.streaming")


def get_sql_definitions() -> dict[str, str]:
    """Return the expanded reference query for each job that has one, keyed by job name."""
    templates = {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in _PACKAGES
        for path in files(package).joinpath("sql").iterdir()
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {
        name: expand(name) for name in sorted(templates) if not name.startswith("_")
    }
