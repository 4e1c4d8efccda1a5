"""DuckDB SQL stating what the table jobs return, used to test them.

Each file is named for the result it computes and reads the tables as views
named ``payments`` and ``vendor_accounts``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
