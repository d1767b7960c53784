"""Independent DuckDB reference queries that compute each job's expected output from the input tables.

A package's ``sql`` directory has one file per job. Shared CTEs, such as ``closes``
and ``facts``, are defined once in ``terms.sql``.
"""

from __future__ import annotations

from importlib.resources import files


def expected_sql(*packages: str) -> dict[str, str]:
    """Return the self-contained reference queries defined in the given packages, keyed by job name."""
    shared_ctes = files("yieldmart").joinpath("terms.sql").read_text(encoding="utf-8")
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_ctes}SELECT * FROM (\n{file.read_text(encoding='utf-8')})"
        for package in packages
        for file in files(package).joinpath("sql").iterdir()
    }
