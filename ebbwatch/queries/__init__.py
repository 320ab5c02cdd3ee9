"""Named queries over a directory of the service's tables, each a function of `(spark, data_dir)`.

If a query can be expressed in SQL, a `<NAME>_SQL` constant follows the function. It is a reference
implementation in DuckDB's dialect, not optimized for scale, that the tests compare the query
against.

Queries that store or stream their output write to a scratch directory under `spark.checkpoint.dir`.
To keep that output, call the job in `plans` or `streaming` with your own path.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.queries import (
    deliveries,
    evaluation,
    events,
    exploration,
    features,
    history,
    live,
    updates,
    users,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    deliveries,
    events,
    exploration,
    features,
    evaluation,
    users,
    history,
    updates,
    live,
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def sql_statement(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
