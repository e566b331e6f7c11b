"""Query functions that expose each library result with the signature ``(spark, data_dir)``.

``data_dir`` contains the input tables. A query that wraps a job writes to a scratch folder under
``spark.checkpoint.dir`` and returns the published result. To keep the outputs, run the job
directly with an output folder.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from studyloom.queries import (
    cohorts,
    derivations,
    intake,
    listings,
    live,
    models,
    safety,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in (intake, derivations, safety, listings, cohorts, live, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
