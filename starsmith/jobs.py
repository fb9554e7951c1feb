"""Job discovery.

A job is a public function in one of `JOB_PACKAGES` that takes `spark` as its first parameter and
returns a DataFrame. Its remaining parameters are directory paths, followed by keyword-only options.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

JOB_PACKAGES = ["plans", "quality", "analytics", "models", "streaming"]

Job = Callable[..., DataFrame]


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    return (
        not func.__name__.startswith("_")
        and list(signature.parameters)[:1] == ["spark"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by function name."""
    jobs = {}
    for package in JOB_PACKAGES:
        prefix = f"starsmith.{package}"
        for module_info in iter_modules(import_module(prefix).__path__, f"{prefix}."):
            for name, func in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if func.__module__ == module_info.name and _is_job(func):
                    jobs[name] = func
    return jobs
