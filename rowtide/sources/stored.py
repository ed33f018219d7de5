"""Open stored tables by name, so that one job's output can be another job's input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowtide.location import Location
from rowtide.schemas import TABLE_SCHEMAS
from rowtide.sinks.attempts import AttemptLog
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.sinks.tables import VersionedTable


def open_table(name: str, search_dirs: Sequence[Location]) -> DataFrame:
    """Read a table from the first directory containing it as plain ``<name>.parquet`` or as job output ``<name>``."""
    for directory in search_dirs:
        if (parquet_path := directory / f"{name}.parquet").exists():
            return parquet_path.read(TABLE_SCHEMAS[name])
        if (output_dir := directory / name).exists():
            schema = StructType.fromDDL(TABLE_SCHEMAS[name])
            return _read_output(output_dir, schema).select(*schema.names)
    raise FileNotFoundError(
        f"there is no table {name} in {', '.join(directory.path for directory in search_dirs)}"
    )


def _read_output(output_dir: Location, schema: StructType) -> DataFrame:
    first_entry = next(iter(output_dir.names()), "")
    if first_entry.startswith("version="):
        return VersionedTable(output_dir).read()
    if first_entry.startswith("day="):
        return AttemptLog(output_dir).read()
    if first_entry.endswith("schema.json"):
        return KeyedTable(output_dir).read()
    return output_dir.read(schema)
