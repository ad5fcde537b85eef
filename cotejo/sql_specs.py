"""Reference SQL, in DuckDB's dialect, that specifies the expected result of each query.

Each statement is stored in the `sql` directory of its query's package and is written for clarity rather
than scale, so the Spark implementation can be verified against it. Statements reference input tables by
name and may reference other statements the same way.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of statement `name` in topological order."""
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements()[name])
    direct_deps = [source for source in sources if source in statements()]
    return list(
        dict.fromkeys(
            dep
            for source in direct_deps
            for dep in (*resolve_dependencies(source), source)
        )
    )


def build_standalone_query(name: str) -> str:
    """Build a single query over the input tables, with the statement and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{statements()[cte_name]})"
        for cte_name in (*resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
