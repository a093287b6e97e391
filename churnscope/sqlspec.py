"""Plain SQL statements of what the jobs compute, written for DuckDB over the raw tables.

They state each result independently of the Spark plans and are what the
tests compare the jobs against. Each statement is a ``.sql`` file beside the
module that builds the job, named after the job. A first line such as
``-- uses: scores, flags`` makes the named intermediate results available as
common table expressions (with everything they in turn use). Files whose
name starts with ``_`` are intermediate results only.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("churnscope.sources", "churnscope.operators", "churnscope.plans")
_USES = "-- uses:"

# Stored results a statement may read as a table of this name.
STORED = {"scores"}

# Intermediate results a statement may use, and the statement defining each.
ALIASES = {
    "base": "clean_customer_base",
    "behavior": "customer_behavior",
    "flags": "previously_churned_flags",
    "declining": "_declining_customers",
    "curve": "retention_survival_curve",
}


def _files() -> dict[str, str]:
    out = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8").strip().rstrip(";")
    return out


def _split(text: str) -> tuple[list[str], str]:
    first, _, rest = text.partition("\n")
    if first.startswith(_USES):
        return [u.strip() for u in first[len(_USES):].split(",") if u.strip()], rest.strip()
    return [], text


def _ctes(name: str, files: dict[str, str], seen: list[str]) -> None:
    """Appends the aliases ``name`` depends on, dependencies first."""
    uses, _ = _split(files[name])
    for alias in uses:
        if alias in STORED:
            continue
        target = ALIASES[alias]
        if alias not in seen:
            _ctes(target, files, seen)
            if alias not in seen:
                seen.append(alias)


def compose(name: str, files: dict[str, str] | None = None) -> str:
    """The complete statement for ``name`` with its intermediate results inlined."""
    files = _files() if files is None else files
    order: list[str] = []
    _ctes(name, files, order)
    _, body = _split(files[name])
    if not order:
        return body
    defs = ",\n".join(f"{alias} AS (\n{_split(files[ALIASES[alias]])[1]}\n)" for alias in order)
    if body[:4].upper() == "WITH":
        return f"WITH {defs},\n{body[4:].lstrip()}"
    return f"WITH {defs}\n{body}"


def statements(stored: bool = False) -> dict[str, str]:
    """The SQL of jobs, complete and keyed by job name.

    By default those that read the raw tables alone; with ``stored`` those
    that also read the stored customer risk scores, as a table ``scores``.
    """
    files = _files()
    return {
        name: compose(name, files)
        for name in files
        if not name.startswith("_") and bool(STORED.intersection(_split(files[name])[0])) == stored
    }
