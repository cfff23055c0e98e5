"""End-to-end jobs, one subpackage per domain.

Every job function takes ``(spark, base)`` where ``base`` is a folder of Parquet
tables named ``<table>.parquet``; it returns a DataFrame.  Where a job's result
can be stated in plain SQL, a ``<job>.sql`` file beside the domain's code states
it over the same tables (registered as views under their names); the tests run
it on DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def load_sql(domain: str, name: str) -> str:
    """The reference SQL ``meridian/plans/<domain>/<name>.sql``."""
    return resources.files(f"meridian.plans.{domain}").joinpath(f"{name}.sql").read_text()


def sql_names(domain: str) -> list[str]:
    """Names of the jobs of a domain that have reference SQL."""
    folder = resources.files(f"meridian.plans.{domain}")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
