"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file computes the result of the job of the same name from
the source tables registered as views under their own names. The test suite
runs them with DuckDB and compares the results with the Spark jobs. A name in
braces stands for the text of that file.
"""

from __future__ import annotations

import re
from importlib import resources


def load(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_/]+)\}", lambda match: load(match[1]), text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
