"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradeflow.plans import (
    audits,
    layers,
    maintenance,
    market,
    models,
    publishing,
    rehearsals,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (
        layers,
        rehearsals,
        publishing,
        maintenance,
        audits,
        market,
        streams,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
