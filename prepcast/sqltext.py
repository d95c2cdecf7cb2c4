"""Assembly of reference SQL texts from named common table expressions.

Reference SQL states, in plain DuckDB SQL over the input tables, what a query
returns. Tests run it next to the Spark job and compare the results. Each
module keeps the SQL of its own queries beside their code; shared steps are
named expressions that later texts reuse.
"""

from __future__ import annotations


def with_steps(steps: list[tuple[str, str]], final: str) -> str:
    """``WITH name AS (body), ... final``, keeping the first of repeated names."""
    seen: dict[str, str] = {}
    for name, body in steps:
        seen.setdefault(name, body)
    if not seen:
        return final.strip() + "\n"
    ctes = ",\n".join(f"{name} AS (\n{body.strip()}\n)" for name, body in seen.items())
    return f"WITH {ctes}\n{final.strip()}\n"
