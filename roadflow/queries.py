"""Discovery of named queries: public functions whose first parameters are `(spark, data_dir)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadflow import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                    queries[name] = function
    return queries
