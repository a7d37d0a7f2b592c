"""Reference implementations of the queries in plain DuckDB SQL.

Each ``sql`` folder holds the definitions for the code beside it. They are written for clarity
rather than scale, and the tests compare the Spark jobs with them. A first line ``-- uses: a, b``
includes other definitions as CTEs, and ``$macro(x)`` expands to one of the macros below.
"""

import re
from functools import cache
from pathlib import Path

_SQL_MACROS = {
    "fields": """list_transform(
        regexp_extract_all(',' || @, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda v: nullif(CASE WHEN v LIKE '"%' THEN replace(v[2:-2], '""', '"') ELSE v END, ''))""",
    "era_date": """CASE WHEN regexp_full_match(@, '[2-5][0-9]{6}') THEN try_strptime(
        ([1911, 1925, 1988, 2018][@[1]::INT - 1] + @[2:3]::INT) || @[4:7], '%Y%m%d')::DATE END""",
    "slash_date": """CASE WHEN regexp_full_match(@, '(19|20|21)[0-9]{2}/[0-9]{1,2}/[0-9]{1,2}')
        THEN try_strptime(@, '%Y/%m/%d')::DATE END""",
    "dash_date": """CASE WHEN regexp_full_match(@, '(19|20|21)[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}')
        THEN try_strptime(@, '%Y-%m-%d')::DATE END""",
    "slash_text": "strftime(@, '%Y/%m/%d')",
    "days": "CASE WHEN regexp_full_match(@, '[0-9]{1,3}') THEN @::INT END",
    "code": "CASE WHEN regexp_full_match(@, '[1-9][0-9]{0,8}') THEN @ END",
    "amount": """CASE WHEN regexp_full_match(@, '-?[0-9]{1,9}([.][0-9]{1,5})?')
        THEN @::DECIMAL(18, 5) END""",
}


@cache
def definition_files() -> dict[str, Path]:
    """Map each definition name to its SQL file."""
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def _collect_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    """Add the SQL of a definition and its dependencies to ``resolved``, in topological order."""
    sql = definition_files()[name].read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.+)", sql)
    for dependency in uses_match[1].split(", ") if uses_match else []:
        _collect_dependencies(dependency, resolved)
    resolved.setdefault(name, sql)
    return resolved


def build_definition_sql(name: str) -> str:
    """Build one SQL statement for a definition. It expects views named after the input tables."""
    ctes = [
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_dependencies(name, {}).items()
    ]
    statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(
        r"\$(\w+)\(([^()]+)\)",
        lambda match: "(" + _SQL_MACROS[match[1]].replace("@", match[2]) + ")",
        statement,
    )
