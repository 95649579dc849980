"""Reference SQL (DuckDB) that defines each job's expected output for the tests.

The queries are stored in ``sql/`` directories next to the jobs. A query declares its dependencies
in ``-- uses:`` lines.
"""

import re
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def load_sql(name: str) -> str:
    """Return the named query over the input tables, with all its dependencies included as CTEs."""
    files = sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\w+", " ".join(_USES.findall(sql))):
            add_cte(dependency)
        ctes.setdefault(cte_name, _USES.sub("", sql))

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
