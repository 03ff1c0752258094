"""End-to-end jobs. Each public job takes ``(spark, data_dir)`` plus keyword
parameters and returns a DataFrame.

Some jobs have a DuckDB SQL statement beside them that states the same
result over the raw tables (registered as views under their table names);
``reference_sql(name)`` returns it. The test suite compares the two.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement stored as ``<name>.sql`` beside the jobs.

    ``@other@`` in it stands for the text of ``other.sql``.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"@(\w+)@", lambda other: reference_sql(other[1]), text)


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
