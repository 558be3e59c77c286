"""Registry of built-in jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from promptmeter.plans import (
    administration,
    approximate,
    audience,
    dashboard,
    engagement,
    graphs,
    ingestion,
    learned,
    live,
    quality,
    tokens,
    views,
)

TOPICS = (
    ingestion,
    views,
    dashboard,
    tokens,
    audience,
    engagement,
    administration,
    quality,
    graphs,
    approximate,
    learned,
    live,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in TOPICS
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
