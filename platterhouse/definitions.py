r"""Reference implementations of the queries in plain DuckDB SQL.

Each package keeps its definitions in its `sql` directory, one file per result. They favour clarity and
correctness over speed, and the tests compare Spark job output against them. A definition references raw
tables and other definitions by name, and may apply the `time_text`, `day_text` and `stripped` macros to a column.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]+"

# In each macro, @ is a placeholder for the column.
_SQL_MACROS = {
    "day_text": r"if(regexp_full_match(@, '\d{4}-\d\d-\d\d') AND @ >= '0001', try_cast(@ AS DATE), NULL)",
    "time_text": rf"""if(
        regexp_full_match(@, '\d{{4}}-\d\d-\d\d([ T]{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?') AND @ >= '0001',
        try_cast(regexp_replace(@, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - coalesce(try_cast(ltrim(regexp_extract(@, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL), INTERVAL 0 DAY),
        NULL)""",
    "stripped": f"regexp_replace(@, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')",
}


def get_definition_sql(name: str) -> str:
    """Return a single SQL statement that computes the named result from the raw tables."""
    return build_standalone_sql(f"SELECT * FROM {name}")


def build_standalone_sql(query: str) -> str:
    """Return `query` as a single statement, with its dependencies prepended as CTEs and macros expanded."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in _find_sql_files() and name not in dependencies:
                text = _find_sql_files()[name].read_text()
                collect_dependencies(text)
                dependencies[name] = text

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS (\n{text})"
        for name, text in {**dependencies, "result": f"{query}\n"}.items()
    )
    macro_pattern = rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)\)"
    expanded = re.sub(
        macro_pattern, lambda match: _SQL_MACROS[match[1]].replace("@", match[2]), ctes
    )
    return f"WITH {expanded}\nSELECT * FROM result"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
