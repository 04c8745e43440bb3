"""Job discovery. A job is any public function with the signature ``(spark, data_dir, ...)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetwake import plans, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (streaming, plans)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, _is_job)
        if function.__module__ == module.__name__
    }


def get_job_defaults(job: Job) -> dict[str, object]:
    """Return the default value of each job parameter after ``spark`` and ``data_dir``."""
    return {
        parameter.name: parameter.default
        for parameter in list(inspect.signature(job).parameters.values())[2:]
    }


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
