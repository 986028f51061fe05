"""Registry that exposes every query by name, as in ``queries.fact_login(spark, source)``.

A query takes a session and the folder of raw tables, runs over all games and days, and returns a
DataFrame. Most also take a store: the folder where they write their output tables and read those
of earlier jobs. Any function in the packages below whose first two parameters are ``spark`` and
``source`` is discovered automatically, so there is no list to maintain.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

_PACKAGES = "ingest events models plans quality analytics streaming learning".split()


def _discover_queries() -> Iterator[tuple[str, Callable]]:
    for package_name in _PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for function_name, function in inspect.getmembers(
                module, inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "source",
                ]:
                    yield function_name, function


QUERIES = dict(_discover_queries())
__all__ = list(QUERIES)
globals().update(QUERIES)
