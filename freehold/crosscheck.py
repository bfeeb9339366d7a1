"""Reference implementations of the queries in DuckDB SQL, used to verify the Spark jobs independently.

Each statement is a ``.sql`` file next to the code it checks. A ``$name`` placeholder expands to
the named statement as a subquery, so that shared definitions are written once.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _files()


def statement(name: str) -> str:
    """Return the named SQL statement with all references expanded."""
    return expand_references(_files()[name].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace every ``$name`` in ``sql`` with the named statement as a parenthesized subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{statement(name)})" for name in template.get_identifiers()}
    )
