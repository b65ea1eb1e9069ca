"""Cleaning, profiling and analysis jobs over the athlete feeds."""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """Text of the reference SQL file ``<name>.sql`` kept beside the jobs.

    The SQL states what a job returns over the input tables registered as
    views under their own names; tests run it in DuckDB and compare.
    """
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
