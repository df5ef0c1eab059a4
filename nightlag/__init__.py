"""Diagnose slow nightly batch workloads with PySpark.

* ``nightlag.functions``: column expressions.
* ``nightlag.operators``: general-purpose operators that stay parallel on skewed data.
* ``nightlag.sources``: readers, writers and restart-safe table storage.
* ``nightlag.plans``: analyses implemented as DataFrame transformations.
* ``nightlag.jobs`` and ``nightlag.streaming``: end-to-end batch and streaming jobs.
* ``nightlag.queries``: predefined queries that run each analysis on a folder of Parquet tables.
"""

from nightlag.session import build_session
from nightlag.settings import SpikeRule

__all__ = ["SpikeRule", "build_session"]
