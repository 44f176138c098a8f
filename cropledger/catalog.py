"""Job discovery for the command-line interface."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from cropledger import jobs, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions in the job packages whose first parameters are ``spark, tables_dir``."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (jobs, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables_dir"]
    }
