"""JSON Lines output for the serving layer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starhouse.sources.files import export_writer


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the rows as JSON Lines and read them back with the same schema.

    Null fields are written explicitly so that every object has the same keys.
    """
    export_writer(rows, path).json(path, ignoreNullFields=False)
    return rows.sparkSession.read.json(path, schema=rows.schema, mode="FAILFAST")
