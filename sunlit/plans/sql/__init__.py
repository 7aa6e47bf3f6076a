"""DuckDB statements of what the deterministic queries return.

Each ``<query>.sql`` file states one query's result over views named like the
tables; ``{window_metrics}`` and ``{classified}`` placeholders expand to the
shared window and classification steps.  Tests compare the Spark queries
with these statements.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def expanded(name: str) -> str:
    text = load(name)
    wm = load("window_metrics")
    if "{classified}" in text:
        text = text.replace("{classified}", load("classify_anomalies").replace("{window_metrics}", wm))
    return text.replace("{window_metrics}", wm)


def oracle_queries() -> dict[str, str]:
    names = sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
    return {n: expanded(n) for n in names}
