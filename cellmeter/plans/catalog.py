"""Registry for looking up predefined plans by name."""

import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cellmeter.functions.times import parse_hour
from cellmeter.plans import (
    batch,
    customers,
    live,
    maintenance,
    network,
    predictions,
    quality,
    serving,
    speed,
    usage,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    speed,
    batch,
    serving,
    live,
    maintenance,
    quality,
    customers,
    usage,
    network,
    predictions,
)
_PARAMETER_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: parse_hour,
    Sequence[str]: lambda text: text.split(","),
}


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and not name.startswith("_")
    }


def get_reference_sql(plan: Plan) -> str | None:
    """Return the plan's DuckDB reference query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)


def parse_parameters(plan: Plan, raw_params: Mapping[str, str]) -> dict[str, object]:
    """Parse strings into the annotated types of the plan's optional parameters."""
    optional_params = dict(list(inspect.signature(plan).parameters.items())[2:])
    unknown_names = sorted(set(raw_params) - set(optional_params))
    if unknown_names:
        raise ValueError(
            f"{plan.__name__} takes the parameters {list(optional_params)}, not {unknown_names}"
        )
    return {
        name: _PARAMETER_PARSERS[optional_params[name].annotation](text)
        for name, text in raw_params.items()
    }
