"""Registry of named queries. Each takes a session and a data folder and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import queries as analytics
from tillroll.baskets import queries as baskets
from tillroll.models import queries as models
from tillroll.plans import queries as plans
from tillroll.plans import steps
from tillroll.quality import queries as quality
from tillroll.sketches import queries as sketches
from tillroll.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        plans,
        steps,
        quality,
        analytics,
        baskets,
        sketches,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
