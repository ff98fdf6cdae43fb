"""Discovery of result functions by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from ratewake import plans


def discover_results() -> dict[str, Callable[..., DataFrame]]:
    """Return the public plan functions that require exactly ``(spark, data_dir)``, keyed by name.

    ``load_*`` functions share that signature but are excluded because they only provide inputs.
    """
    results = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [
                p.name for p in parameters if p.default is inspect.Parameter.empty
            ]
            if required == ["spark", "data_dir"] and not name.startswith(
                ("_", "load_")
            ):
                results[name] = function
    return dict(sorted(results.items()))
