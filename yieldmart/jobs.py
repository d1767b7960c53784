"""The list of jobs: functions of a session and a data folder that can be run by name."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable
from importlib import import_module
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
_JobType = TypeVar("_JobType", bound=Job)

_PACKAGES = ("yieldmart.plans", "yieldmart.streaming")
_JOBS: dict[str, Job] = {}


def job(function: _JobType) -> _JobType:
    """Offer a function on the command line, under its own name. The function itself is unchanged."""
    _JOBS[function.__name__] = function
    return function


def find_jobs() -> dict[str, Job]:
    """All jobs of the library, in order of name."""
    for package in _PACKAGES:
        for module in pkgutil.iter_modules(import_module(package).__path__):
            import_module(f"{package}.{module.name}")
    return dict(sorted(_JOBS.items()))
