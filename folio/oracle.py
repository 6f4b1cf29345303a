"""Independent SQL statements of queries, used to cross-check the DataFrame jobs.

A ``<query>.sql`` file beside an operator module states what that query returns, in
DuckDB's dialect, over the stored tables registered as views under their names. The
statements are written from the rules, not from the DataFrame code, so the two can
disagree when either is wrong.
"""

from __future__ import annotations

import os

_ROOT = os.path.dirname(__file__)


def oracle_statements() -> dict[str, str]:
    """Query name to SQL text, one entry per ``.sql`` file in the package."""
    out = {}
    for folder, _, files in os.walk(_ROOT):
        for name in sorted(files):
            if name.endswith(".sql"):
                with open(os.path.join(folder, name), encoding="utf-8") as f:
                    out[name[: -len(".sql")]] = f.read()
    return dict(sorted(out.items()))
