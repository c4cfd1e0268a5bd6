"""Discovery of jobs that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "sources",
    "plans",
    "reports",
    "quality",
    "analytics",
    "streaming",
    "learning",
)


def discover_jobs() -> dict[str, Job]:
    """Return all public functions that build a DataFrame from only a session and a path, by name."""
    jobs = {}
    for package in (import_module(f"orderlake.{name}") for name in _JOB_PACKAGES):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if func.__module__ == module_info.name and _is_job(func):
                    jobs[name] = func
    return jobs


def _is_job(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    is_public = not func.__name__.startswith("_")
    return is_public and required in (["spark", "source"], ["spark", "folder"])
