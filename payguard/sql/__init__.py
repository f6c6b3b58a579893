"""Reference SQL (DuckDB dialect) stating what each query returns.

The files are independent, plain-SQL statements of the queries' results
over tables registered as views under their own names. They serve as
oracles in the tests. A file may embed another one with `{{name}}`, which
is replaced by that file's statement as a subquery.
"""

from __future__ import annotations

import os
import re

HERE = os.path.dirname(__file__)
_REF = re.compile(r"\{\{(\w+)\}\}")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql"))


def render(name: str, _seen: tuple = ()) -> str:
    """The statement of `name` with every embedded reference expanded."""
    if name in _seen:
        raise ValueError(f"circular SQL reference: {name}")
    with open(os.path.join(HERE, name + ".sql")) as fh:
        text = fh.read().strip().rstrip(";")
    return _REF.sub(lambda m: "(" + render(m.group(1), _seen + (name,)) + ")", text)
