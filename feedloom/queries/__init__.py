"""Built-in jobs over a landing zone. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The files in ``sql/`` define the expected results in plain DuckDB SQL, and the
tests compare each job against its reference query.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from feedloom.sources.windows import Period
from feedloom.workspace import new_folder

# Run date of the data in the landing zone.
AS_OF = date(2026, 6, 1)
HISTORY = Period.history(AS_OF)
RECENT = Period.lookback(AS_OF)


def output_folder(spark: SparkSession, output_dir: str | None, label: str) -> str:
    """Return a job-specific subdirectory of ``output_dir``, so overwriting its tables leaves other output intact."""
    return f"{output_dir}/{label}" if output_dir else new_folder(spark, label)
