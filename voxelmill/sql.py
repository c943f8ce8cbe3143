"""DuckDB SQL that states what some jobs return, used to check them.

Each ``sql/NAME.sql`` file beside a module's code computes the result of
job ``NAME`` over the session tables registered as views under their own
names.  They are plain, voxel-by-voxel formulations, independent of the
Spark plans they check.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def check_sql() -> dict[str, str]:
    """Map of job name to its check SQL."""
    found = {}
    for path in sorted(_ROOT.glob("*/sql/*.sql")):
        found[path.stem] = path.read_text()
    return found
