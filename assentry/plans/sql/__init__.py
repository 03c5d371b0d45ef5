"""Reference SQL implementations of the plans, run in DuckDB against a dataset's tables.

They favour clarity over speed and serve as an independent check of the Spark code. A file includes
another with ``{{name}}``. DuckDB does not accept trailing text after a JSON object or read the last
value of a duplicate key, so the queries are only valid for data without those two edge cases.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load ``NAME.sql`` and recursively expand its includes."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_sql(match[1]), template)
