"""Batch job discovery for the CLI and the tests."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from payweave import plans


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions under ``plans`` that take ``spark`` and ``tables_dir`` first."""
    jobs = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if leading_params == ["spark", "tables_dir"] and not name.startswith("_"):
                jobs[name] = function
    return dict(sorted(jobs.items()))
