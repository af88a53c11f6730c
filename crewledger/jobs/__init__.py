"""Job entry points. Each job takes a Spark session and a data location and returns a DataFrame.

Jobs with an ``output`` parameter also write tables or files there, defaulting to a new directory
under ``spark.checkpoint.dir``. Jobs report diagnostics through the ``crewledger`` logger.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from crewledger.jobs import (
    bookings,
    capacity,
    compensation,
    erasure,
    forecasts,
    leave,
    people,
    quality,
    sales,
    sharing,
    storage,
    streams,
)

_JOB_MODULES = (
    compensation,
    people,
    leave,
    bookings,
    capacity,
    sales,
    forecasts,
    quality,
    sharing,
    erasure,
    storage,
    streams,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
