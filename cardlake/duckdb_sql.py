"""The queries' results stated a second time, in DuckDB SQL, so that tests can compare the two.

Each ``NAME.sql`` file lies beside the code of the query NAME and selects from the input tables.
A line ``-- needs: a, b`` lets it select from the results of other such files too.
A line ``-- like: a with b for c`` stands for the statement of ``a``, reading ``b`` where that reads ``c``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_NEEDS_DIRECTIVE = re.compile(r"^-- needs: (.+)$", re.MULTILINE)
_LIKE_DIRECTIVE = re.compile(r"^-- like: (\w+) with (\w+) for (\w+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    texts = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }

    def borrowed(line: re.Match) -> str:
        return re.sub(rf"\b{line[3]}\b", line[2], texts[line[1]])

    return {name: _LIKE_DIRECTIVE.sub(borrowed, text) for name, text in texts.items()}


def has_sql(name: str) -> bool:
    return name in _load_statements()


def load_sql(name: str) -> str:
    """One self-contained statement for ``name``."""
    parts = ",\n".join(
        f"{needed} AS (\n{_load_statements()[needed]})"
        for needed in _resolve_dependencies(name)
    )
    return (
        f"WITH {parts}\nSELECT * FROM (\n{_load_statements()[name]})"
        if parts
        else _load_statements()[name]
    )


def _resolve_dependencies(name: str) -> list[str]:
    """All that ``name`` needs, each after whatever it needs itself."""
    direct = [
        needed
        for line in _NEEDS_DIRECTIVE.findall(_load_statements()[name])
        for needed in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            each
            for needed in direct
            for each in [*_resolve_dependencies(needed), needed]
        )
    )
