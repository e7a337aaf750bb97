"""Discover jobs: functions that require only `spark` and `data_dir` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = ("listings", "countries", "climate", "catalog", "streaming")


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    required_params = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def get_job_options(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters after `spark` and `data_dir`. All have defaults."""
    return list(inspect.signature(job).parameters.values())[2:]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package_name in PACKAGES:
        package = importlib.import_module(f"gleanery.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs.update({name: func for name, func in functions if _is_job(func)})
    return jobs
