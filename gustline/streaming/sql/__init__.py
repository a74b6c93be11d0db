"""DuckDB statements stating what queries return, over the tables registered as views."""

from pathlib import Path

_HERE = Path(__file__).parent


def text(name: str) -> str:
    """The statement in ``<name>.sql`` beside this module."""
    return (_HERE / f"{name}.sql").read_text()
