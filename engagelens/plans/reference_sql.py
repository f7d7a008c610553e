"""DuckDB statements of what the batch queries return, used to test them.

Each ``sql/<query>.sql`` file is a SELECT over the shared stage definitions
in ``sql/_corpus.sql``; the raw tables are expected as views named after
them (video_raw, comment_raw, comment_probs, ...).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql() -> dict[str, str]:
    prefix = (SQL_DIR / "_corpus.sql").read_text()
    return {p.stem: prefix + "\n" + p.read_text()
            for p in sorted(SQL_DIR.glob("*.sql")) if not p.name.startswith("_")}
