"""Registry of batch and streaming jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hexcast.plans import (
    coverage,
    evaluation,
    features,
    maintenance,
    maps,
    readings,
    scoring,
    serving,
    towers,
    training,
    workflow,
)
from hexcast.streaming import readings as reading_streams
from hexcast.streaming import serving as serving_streams

_MODULES = (
    workflow,
    readings,
    towers,
    coverage,
    features,
    maintenance,
    training,
    scoring,
    evaluation,
    serving,
    maps,
    reading_streams,
    serving_streams,
)

# A job is a function whose first two parameters are `spark` and `source` (the source namespace path).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
}
