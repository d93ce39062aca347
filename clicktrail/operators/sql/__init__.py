"""Reference SQL (DuckDB dialect) stating what several queries return.

Each file is a query over the tables registered as views under their own
names (``web_events``, ``products``, ``event_feed``). A file may embed another
one with ``{name}``, e.g. ``WITH sessions AS ({sessionize})``.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    return re.sub(r"\{([a-z_][a-z0-9_]*)\}", lambda m: reference_sql(m.group(1)), text)
