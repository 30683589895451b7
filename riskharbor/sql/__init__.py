"""DuckDB statements of what the batch jobs compute, used to check them.

``statement(name)`` gives one complete statement over views named after the
exported tables: the shared chain (``shipment_chain.sql``) followed by the
job's final SELECT from ``finals/<name>.sql``.
"""

from __future__ import annotations

from importlib import resources


def _text(*parts: str) -> str:
    return resources.files(__name__).joinpath(*parts).read_text(encoding="utf-8")


def available() -> list[str]:
    folder = resources.files(__name__).joinpath("finals")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    final = _text("finals", f"{name}.sql").strip().rstrip(";")
    if final.startswith("-- standalone"):
        return final
    return _text("shipment_chain.sql").rstrip() + "\n" + final + "\n"
