"""Reference SQL definitions of the jobs' results, used to test the Spark implementations.

Each package stores them in its ``sql`` directory, one DuckDB query per file. They favour clear
correctness over scalability. A definition can reference another as if it were a table.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_load_definitions())


def build_definition_query(name: str) -> str:
    """Build a definition's standalone query over the input tables, with dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        referenced_tables = re.findall(
            r"(?:FROM|JOIN)\s+(\w+)", _load_definitions()[current]
        )
        dependencies[current] = sorted(
            list_definition_names().intersection(referenced_tables)
        )
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = (
        f"{cte} AS (\n{_load_definitions()[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
