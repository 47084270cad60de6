"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dayshare.queries import (
    exploration,
    features,
    lags,
    loading,
    modelling,
    past_stats,
    postprocessing,
    scoring,
    streams,
)

MODULES = (
    loading,
    exploration,
    features,
    lags,
    past_stats,
    modelling,
    postprocessing,
    scoring,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
