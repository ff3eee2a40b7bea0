"""Reference implementations of each query in DuckDB SQL, used to cross-check the Spark code.

The statements are in each package's ``sql`` folder. They favour clarity over performance and expect the
input tables as views. A ``$name`` placeholder expands to the statement of that name as a subquery.
"""

import re
from pathlib import Path


def load_sql(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return re.sub(
        r"\$([a-z]\w*)",
        lambda match: f"(\n{load_sql(match[1])})",
        path.read_text(encoding="utf-8"),
    )
