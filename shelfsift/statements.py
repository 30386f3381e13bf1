"""DuckDB SQL equivalents of the jobs, used to verify their results on a single machine.

The statements are stored alongside the jobs, in ``plans/sql`` and ``streaming/sql``, and read the input tables as views.
"""

from importlib.resources import files

_SQL_FOLDERS = [
    files("shelfsift") / package / "sql" for package in ("plans", "streaming")
]

# CTEs shared by several statements, in dependency order: each may reference those before it.
_SHARED_CTES = (
    "tidied_rows",
    "cleaned_rows",
    "checked_rows",
    "valid_rows",
    "final_rows",
    "taken_rows",
    "source_loads",
    "offers",
    "state_entries",
    "run_baselines",
    "previous_sets",
    "numbered_attempts",
    "request_rows",
    "rated_crawls",
    "imported_keys",
    "run_summaries",
)


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on."""
    ctes = []
    for name in reversed(_SHARED_CTES):
        if name in statement or any(name in cte for cte in ctes):
            body = (_SQL_FOLDERS[0] / "shared" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            ctes.insert(0, f"{name} AS MATERIALIZED (\n{body})")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def load_statements() -> dict[str, str]:
    """Load a self-contained SQL statement for each job that has one, keyed by job name."""
    return {
        path.name.removesuffix(".sql"): with_shared_ctes(
            path.read_text(encoding="utf-8")
        )
        for folder in _SQL_FOLDERS
        for path in sorted(folder.iterdir(), key=lambda entry: entry.name)
        if path.name.endswith(".sql")
    }
