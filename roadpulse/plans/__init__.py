"""Query plans: each function takes a session and the folder of landed tables
and returns the DataFrame of one report or table."""

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """DuckDB statements of some reports over views named like the tables,
    used to check those reports in a second engine."""
    return {p.stem: p.read_text() for p in sorted(_SQL.glob("*.sql"))}
