"""Reference SQL for the named jobs, for testing them against an independent engine.

Each ``sql/<job>.sql`` states in DuckDB SQL what the job of that name returns, over the
tables registered as views under their own names. Shared steps live in prefix files of
common table expressions (``metric_path``, ``landing_fields``, ``landing_rates``,
``stream_rows``, ``dataset_checks``); a job file that starts with a comma continues the prefix's ``WITH``
list, one that starts with ``WITH`` stands alone, and any other is the final ``SELECT``.
"""

from __future__ import annotations

from importlib import resources

PREFIXES = ("metric_path", "landing_fields", "landing_rates", "stream_rows", "dataset_checks")

# Jobs whose SQL builds on a prefix other than the metric path.
PREFIX_OF = {
    "streaming_daily_heartbeat": "stream_rows",
    "streaming_quality_monitor": "stream_rows",
}

# Jobs whose SQL builds on two prefixes.
COMBINED = {
    "oee_full_run": ("dataset_checks", "metric_path"),
}


def _text(name: str) -> str:
    return resources.files("oeelens.jobs").joinpath("sql", f"{name}.sql").read_text().strip()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def job_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    body = _strip_comments(_text(name))
    if body.upper().startswith("WITH"):
        return body
    prefixes = COMBINED.get(name, (PREFIX_OF.get(name, "metric_path"),))
    ctes = ",\n".join(_strip_comments(_text(p)) for p in prefixes)
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Every job that has reference SQL, by name."""
    folder = resources.files("oeelens.jobs").joinpath("sql")
    names = sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
    return {n: job_sql(n) for n in names if n not in PREFIXES}
