"""Tables made of several folders, under a name that changes in one step.

The name is a view of the folders it lists, each with the partition values it still
serves. Replacing that view is one change in the catalog: readers see all of a load or
none of it, and a failed run leaves only a folder that nothing names.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

#: View property that holds the folders and what each serves.
PARTS_PROPERTY = "cabmetrics.parts"


def table_parts(spark: SparkSession, name: str) -> dict | None:
    """What :func:`serve` recorded for ``name``, or None if it recorded nothing."""
    if not spark.catalog.tableExists(name):
        return None
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return json.loads(found[PARTS_PROPERTY]) if PARTS_PROPERTY in found else None


def serve(spark: SparkSession, name: str, columns: list[str], by: str, parts: dict[str, list[int]], **notes) -> None:
    """Make ``name`` show the ``columns`` of every folder in ``parts`` where ``by`` has a listed value.

    An empty list serves the whole folder. ``notes`` are recorded beside the parts.
    """
    selects = (
        f"SELECT {', '.join(columns)} FROM parquet.`{folder}`" + (f" WHERE {by} IN ({', '.join(map(str, held))})" if held else "")
        for folder, held in parts.items()
    )
    recorded = json.dumps({"parts": parts, **notes})
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{PARTS_PROPERTY}' = '{recorded}') AS " + " UNION ALL ".join(selects))
