"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file computes one query's result directly from the input tables, named
``raw_events``, ``authors`` and ``editors``. They are independent restatements
used to check the Spark plans, not part of them. ``{web_page_views}`` and
``{app_screen_views}`` inside a file stand for the text of those files.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    for part in ("web_page_views", "app_screen_views"):
        if "{" + part + "}" in text:
            text = text.replace("{" + part + "}", reference_sql(part))
    return text
