"""Reference SQL for DuckDB, used to test the Spark jobs.

Each query has a ``<name>.sql`` file beside its Spark code in
``balcao/plans/<family>/``. Those files read the raw tables (``sale_records``,
``state_targets``, ``payment_rows``, ``payment_files``, ``user_pages``) and a
few shared relations, each also a ``.sql`` file: the cleaned sales lines, the
file verdicts and annotated payment lines, and the chosen user documents and
their tables. :func:`reference_sql` returns a query with the shared relations
it needs placed in front as common table expressions.

Rounding half away from zero is written as a round of the value's shortest
decimal text, which is how Spark rounds a double.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_FAMILIES = ("sales", "payments", "users")

# Shared relations, each defined by <family>/<name>.sql, in dependency order.
SHARED_RELATIONS = (
    ("sales", "vendas"),
    ("sales", "metas"),
    ("payments", "arquivos"),
    ("payments", "pagamentos"),
    ("users", "paginas"),
    ("users", "documentos"),
    ("users", "escolhidos"),
    ("users", "tabela_users"),
    ("users", "users_carregados"),
    ("users", "tabela_address"),
    ("users", "tabela_company"),
    ("users", "tabela_bank"),
)


@cache
def _read(family: str, name: str) -> str:
    return (_HERE / family / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def _refers(text: str, relation: str) -> bool:
    return re.search(rf"\b{relation}\b", text) is not None


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    shared = {name for _, name in SHARED_RELATIONS}
    names = []
    for family in _FAMILIES:
        names += [p.stem for p in sorted((_HERE / family).glob("*.sql")) if p.stem not in shared]
    return names


def reference_sql(name: str) -> str:
    """The complete DuckDB query for ``name``."""
    for family in _FAMILIES:
        if (_HERE / family / f"{name}.sql").exists():
            query = _strip_comments(_read(family, name))
            break
    else:
        raise KeyError(f"no reference SQL for {name}")

    needed: list[tuple[str, str]] = []
    texts = [query]
    for family, relation in reversed(SHARED_RELATIONS):
        if any(_refers(t, relation) for t in texts):
            needed.append((family, relation))
            texts.append(_read(family, relation))
    ctes = [
        f"{relation} AS (\n{_strip_comments(_read(family, relation))}\n)"
        for family, relation in SHARED_RELATIONS
        if (family, relation) in needed
    ]
    if not ctes:
        return query
    head = "WITH " + ",\n".join(ctes)
    if re.match(r"(?is)^with\s", query):
        return head + ",\n" + query[4:].lstrip()
    return head + "\n" + query
