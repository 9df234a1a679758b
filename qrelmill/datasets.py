"""Dataset discovery. A dataset is a public function that takes a session and a data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = ("plans", "steps", "reports", "streaming", "models")


def find_datasets() -> dict[str, Callable[..., DataFrame]]:
    """Return all dataset functions, keyed by name."""
    return {
        name: function
        for module in _iter_modules()
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_dataset(inspect.signature(function))
    }


def find_sql() -> dict[str, str]:
    """Return the DuckDB query for each dataset that has a `<NAME>_SQL` constant, keyed by dataset name."""
    constants = {
        name: value
        for module in _iter_modules()
        for name, value in vars(module).items()
    }
    return {
        name: constants[key]
        for name in find_datasets()
        if (key := f"{name.upper()}_SQL") in constants
    }


def _is_dataset(signature: inspect.Signature) -> bool:
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def _iter_modules() -> Iterator[ModuleType]:
    for name in PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)
