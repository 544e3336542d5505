"""Reference implementations of each query in plain DuckDB SQL over the input tables.

The statements favour clarity over performance. The tests compare the output of the Spark
jobs against them. A `{{name}}` placeholder expands to the statement in `name.sql` as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
