"""Discover the built-in jobs by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedloom.queries import (
    audits,
    loads,
    records,
    reports,
    scans,
    streams,
    syncs,
    tables,
)


def jobs_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Map names to the public query functions that take ``(spark, data_dir)`` and return a DataFrame."""
    jobs = {}
    for module in (syncs, scans, records, tables, loads, audits, reports, streams):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            is_job = list(signature.parameters)[:2] == ["spark", "data_dir"]
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_definition
                and is_job
                and signature.return_annotation == "DataFrame"
            ):
                jobs[name] = function
    return jobs
