"""Ad hoc SQL queries over the source and output tables."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from footwatch.plans.monitor import COMPONENT_STATUS
from footwatch.plans.recipes import TABLE_SPECS
from footwatch.sources.readers import Sources
from footwatch.sources.schemas import SCHEMAS
from footwatch.sources.tables import Destination


def run_sql(
    query: str,
    parameters: Mapping[str, object],
    sources: Sources,
    destination: Destination,
) -> DataFrame:
    """Run a Spark SQL query with the source and daily tables available as temp views.

    ``parameters`` are bound to ``:name`` markers; a table can be passed as ``IDENTIFIER(:name)``.
    Only referenced tables are registered, because listing the files of a large table is slow.
    """
    tokens = set(
        re.findall(r"\w+", " ".join([query, *map(str, parameters.values())]).lower())
    )
    for table in tokens & set(SCHEMAS):
        sources[table].createOrReplaceTempView(table)
    for layout in (COMPONENT_STATUS, *(spec.layout for spec in TABLE_SPECS.values())):
        if layout.name in tokens:
            destination.daily(layout).read().createOrReplaceTempView(layout.name)
    return sources.spark.sql(query, dict(parameters))
