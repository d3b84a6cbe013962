"""Plans: whole jobs assembled from the operators (analyzer, reports, join experiment).

Some jobs have reference SQL beside them (``<job>.sql``, DuckDB dialect over
the input tables registered as views) that states their result independently;
:func:`reference_sql` returns it.
"""

from __future__ import annotations

from pathlib import Path


INCLUDE = "-- include: "


def reference_sql() -> dict[str, str]:
    """Reference SQL of the jobs that have it, by job name.

    A file that starts with ``-- include: NAME`` continues the common table
    expressions of ``NAME.sqlpart`` (the event-log analysis written once).
    """
    folder = Path(__file__).parent
    found = {}
    for path in sorted(folder.glob("*.sql")):
        text = path.read_text()
        if text.startswith(INCLUDE):
            first, rest = text.split("\n", 1)
            text = (folder / f"{first[len(INCLUDE):].strip()}.sqlpart").read_text() + rest
        found[path.stem] = text
    return found
