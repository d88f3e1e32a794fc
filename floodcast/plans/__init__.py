"""End-to-end jobs: each reads the raw tables below a data folder and returns a DataFrame.

Every job is a function of (spark, data_dir). Reference SQL for DuckDB, where a
job's result can be stated in SQL, lies beside the jobs as ``<job>.sql``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over views named like the raw tables.

    ``@other@`` inside a file stands for the SQL of job ``other`` as a subquery.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    while "@" in text:
        start = text.index("@")
        end = text.index("@", start + 1)
        inner = reference_sql(text[start + 1 : end])
        body = "\n".join(line for line in inner.splitlines() if not line.lstrip().startswith("--"))
        text = text[:start] + body + text[end + 1 :]
    return text
