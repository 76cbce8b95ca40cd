"""DuckDB SQL reference implementations, used to validate job output on small datasets.

`<job>.sql` reads input tables by name and may use the CTEs in `shared/`. The cleaning and loading CTEs read from
`raw_reports`, which defaults to the first delivery. A leading `-- raw_reports: <definition>` comment overrides it.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)


def has_sql(job_name: str) -> bool:
    return (_SQL_FOLDER / f"{job_name}.sql").is_file()


def build_job_sql(job_name: str) -> str:
    """Build a self-contained statement by prepending the required shared CTEs to the job's query."""
    query = (_SQL_FOLDER / f"{job_name}.sql").read_text("utf-8")
    source_match = re.search(r"^-- raw_reports: (\w+)", query)
    shared_sql = {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in (_SQL_FOLDER / "shared").iterdir()
    }
    shared_sql["raw_reports"] = (
        f"SELECT * FROM {source_match[1] if source_match else 'first_delivery'}\n"
    )
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for token in re.findall(r"\w+", sql):
            if token in shared_sql and token not in ctes:
                resolve_dependencies(shared_sql[token])
                ctes[token] = f"{token} AS (\n{shared_sql[token]})"

    resolve_dependencies(query)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query})"
        if ctes
        else query
    )
