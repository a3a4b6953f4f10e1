"""End-to-end jobs over a folder of tables, one function per job.

Each job takes the session and the folder holding the tables (``<dir>/<table>.parquet``),
plus keyword parameters whose defaults follow the daily schedule: a per-day job runs on
the feed's newest staged day (or next pending landing folder), and the load time is
``feedline.loadTime`` when set, else midnight after the newest staged day. Jobs that
write put their output under a fresh folder below ``spark.checkpoint.dir`` unless given
``work_dir``, and return what they wrote, read back.

Where a job's result can be stated in SQL, the statement sits beside the module as
``<job>.sql`` (see :func:`job_sql`); the tests run it with DuckDB over the same
tables and compare.
"""

from __future__ import annotations

from importlib import resources


def job_sql(name: str) -> str:
    """The SQL statement, beside the job's module, that states the result of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def job_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
