"""Synthetic flows with runs across many nights, including ties, gaps and duplicates."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from nightlag.sources.tables import INPUT_SCHEMAS, table_path
from tests.support import write_parquet

LAYERS = [[f"{letter}{layer}" for letter in "AbÉ#Z"] for layer in range(4)]


def write_flows(folder: Path) -> str:
    """Write the edges, runs and targets of a layered graph plus a self-loop, and return the output folder."""
    rng = random.Random(12)
    edges = [
        ("loop", "loop"),
        ("after loop", "loop"),
        ("after loop", "A1"),
        *(("A1", job) for job in LAYERS[0]),
    ]
    for layer in range(1, len(LAYERS)):
        upstream_jobs = [job for jobs in LAYERS[:layer] for job in jobs]
        for job in LAYERS[layer]:
            edges += [
                (job, parent)
                for parent in (
                    rng.choice(LAYERS[layer - 1]),
                    *rng.choices(upstream_jobs, k=2),
                )
            ]
    jobs = ["loop", "after loop", "alone", *(job for jobs in LAYERS for job in jobs)]
    runs = []
    for job in rng.choices([job for job in jobs if job != "b1"], k=170):
        start = datetime(2025, 1, 6) + timedelta(
            days=rng.randrange(12), hours=rng.randrange(4)
        )
        seconds = rng.choice([None, -3600.0, 0.0, 3600.0, 3600.0, 7200.0])
        runs.append(
            (
                job,
                start,
                None if seconds is None else start + timedelta(seconds=seconds),
                seconds,
            )
        )
    tables = {
        "job_dependencies": edges,
        "job_runs": runs,
        "flow_targets": list(zip([*jobs, "A3", "unknown"])),
    }
    for name, rows in tables.items():
        write_parquet(table_path(str(folder), name), INPUT_SCHEMAS[name], rows)
    return str(folder)
