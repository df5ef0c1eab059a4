"""End-to-end batch jobs.

Each run writes to a new timestamped subfolder of the output folder, so earlier results are never
overwritten. Rejected rows and files are saved there and logged.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobResult:
    """A job's main result DataFrame and its output folder."""

    rows: DataFrame
    folder: str
