"""Registry of the jobs and queries exposed by the CLI.

Functions are discovered by the names of their first two parameters, so new ones need no explicit registration.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from txnflow import jobs, plans, streaming


def get_all_jobs() -> dict[str, Callable]:
    """Return all batch and streaming jobs, keyed by name."""
    return _discover_functions(jobs, "source", "output") | _discover_functions(
        streaming, "source", "output"
    )


def get_all_queries() -> dict[str, Callable]:
    """Return all built-in queries, keyed by name."""
    return _discover_functions(plans, "spark", "data_dir")


def _discover_functions(
    package: ModuleType, *leading_parameters: str
) -> dict[str, Callable]:
    functions = {}
    for _, module_name, _ in pkgutil.iter_modules(
        package.__path__, f"{package.__name__}."
    ):
        for name, function in inspect.getmembers(
            importlib.import_module(module_name), inspect.isfunction
        ):
            is_public_definition = (
                function.__module__ == module_name and not name.startswith("_")
            )
            if (
                is_public_definition
                and tuple(inspect.signature(function).parameters)[:2]
                == leading_parameters
            ):
                functions[name] = function
    return functions
