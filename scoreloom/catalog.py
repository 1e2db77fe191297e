"""Discovery of the jobs that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

PACKAGES = ("plans", "reports", "audiences", "models", "streaming")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions whose first two parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (import_module(f"scoreloom.{name}") for name in PACKAGES):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(func).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if has_job_signature and not name.startswith("_"):
                    jobs[name] = func
    return jobs
