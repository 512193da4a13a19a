"""Plain-SQL statements of what some jobs compute, for checking them with another engine.

Each ``<name>.sql`` file sits beside the operator it restates and is written
for DuckDB over the same tables, registered as views under their own names.
The files hold ``{placeholders}`` for the job parameters; ``load_sql`` fills
them with the defaults of ``vitals.jobs``. ``@name@`` stands for another
statement, used as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_names() -> list[str]:
    """Names of the statements of jobs; ``_name`` files are shared parts, used only through ``@_name@``."""
    return sorted(p.stem for p in _ROOT.rglob("*.sql") if not p.stem.startswith("_"))


def load_sql(name: str, **params: str) -> str:
    """The statement ``name`` with its placeholders filled from ``vitals.jobs`` defaults and ``params``."""
    return expand(_raw(name), **params)


def expand(text: str, **params: str) -> str:
    """A statement text with ``@name@`` parts replaced and placeholders filled (defaults, then ``params``)."""
    from vitals.jobs import sql_params

    values = sql_params()
    values.update(params)
    return _expand_parts(text).format(**values)


def _expand_parts(text: str) -> str:
    return re.sub(r"@(\w+)@", lambda m: "(\n" + _raw(m.group(1)) + "\n)", text)


def _raw(name: str) -> str:
    """The statement text with every ``@other@`` replaced by that statement in parentheses."""
    matches = list(_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(name)
    return _expand_parts(matches[0].read_text(encoding="utf-8"))
