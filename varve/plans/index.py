"""Discovery of the packaged jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from varve import plans

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return, by name, the public functions under :mod:`varve.plans` whose first parameters are ``spark, sf_dir``."""
    modules = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.walk_packages(plans.__path__, "varve.plans.")
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
    }


def can_resume(job: Job) -> bool:
    """Return whether the job accepts a ``state`` directory that later runs can resume from."""
    return "state" in inspect.signature(job).parameters
