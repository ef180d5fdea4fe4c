"""Reference SQL (DuckDB dialect) stating independently what a query returns.

Each ``.sql`` file beside this module computes one result from the stored
tables registered as views under their names.  A file may embed another as
a subquery with ``{{name}}``.  Tests compare the Spark queries with them.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m.group(1)), text)
