"""Catalogue of the jobs, by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wearcast.plans import (
    comparison, fleet, gathering, monitoring, profiling, reliability, repair, scoring, selection, streams, text, training,
)

JOB_MODULES = (training, profiling, repair, scoring, monitoring, fleet, reliability, selection, comparison, gathering, text, streams)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function of the plan modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                takes_folder = fn.__code__.co_varnames[:2] == ("spark", "data_dir")
                if takes_folder and fn.__annotations__.get("return") in ("DataFrame", DataFrame):
                    jobs[name] = fn
    return dict(sorted(jobs.items()))
