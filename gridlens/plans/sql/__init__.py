"""Reference SQL for the datasets, written for DuckDB over the raw tables.

Each ``<name>.sql`` states in plain SQL what the dataset ``name`` returns;
the tests run it over the same Parquet files and compare with the Spark
result. A file may start with ``-- uses: a, b`` to read other datasets by
name; ``load_sql`` inlines them as common table expressions so that every
returned string runs on its own against the raw tables.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def _raw(name: str) -> tuple[list[str], str]:
    text = (_DIR / f"{name}.sql").read_text()
    uses: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses += [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        else:
            body.append(line)
    return uses, "\n".join(body).strip().rstrip(";")


def _order(name: str, seen: dict[str, None]) -> None:
    uses, _ = _raw(name)
    for u in uses:
        if u not in seen:
            _order(u, seen)
    seen.setdefault(name, None)


def load_sql(name: str) -> str:
    """The self-contained SQL text of dataset ``name``."""
    order: dict[str, None] = {}
    _order(name, order)
    deps = [d for d in order if d != name]
    _, body = _raw(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_raw(d)[1]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
