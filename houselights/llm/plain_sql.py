"""Reference DuckDB queries used to independently validate some of the corpus reports."""

from importlib.resources import files

_SQL_DIR = files("houselights.llm") / "sql"

EXACT_COPIES = (_SQL_DIR / "exact_copies.sql").read_text(encoding="utf-8")
NEAR_DUPLICATE_GROUPS = (_SQL_DIR / "near_duplicate_groups.sql").read_text(
    encoding="utf-8"
)
