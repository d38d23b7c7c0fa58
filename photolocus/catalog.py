"""Registry of the jobs whose only input is a directory of tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from photolocus.plans import (
    cleaning,
    clustering,
    end_to_end,
    images,
    ingest,
    neighbours,
    placing,
    profiling,
    scoring,
    spatial,
    stored_models,
    text,
)
from photolocus.streaming import jobs as streams

_MODULES = [
    ingest,
    profiling,
    cleaning,
    text,
    spatial,
    clustering,
    neighbours,
    placing,
    stored_models,
    scoring,
    images,
    end_to_end,
    streams,
]
_JOB_SIGNATURES = [["spark", "data_dir"], ["spark", "data_dir", "output_dir"]]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters) in _JOB_SIGNATURES
}


def writes_outputs(job: Callable[..., DataFrame]) -> bool:
    """Return whether the job accepts an ``output_dir`` parameter."""
    return "output_dir" in inspect.signature(job).parameters
