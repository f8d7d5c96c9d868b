"""Bootstrap tables whose existing IDs were generated by a database sequence."""

from dataclasses import replace

from pyspark.sql import functions as F

from txnflow.sources.files import Folder
from txnflow.sources.store import Store
from txnflow.sources.table import Table


def bootstrap_table(table: Table, source: Store | None, output: Store) -> int:
    """Seed an append-only table in ``output`` from ``source`` and return the floor for new IDs.

    The first call copies the rows and records the maximum ID. Later calls return that value, so an input row
    gets the same ID in any run. The copy is skipped if the source and output locations are the same.
    """
    marker_dir = Folder(output.spark, f"{output.location(table)}/_id_floor")
    if marker_names := marker_dir.names():
        return int(marker_names[0])
    if source and source.location(table) != output.location(table):
        output.append(replace(table, key=("id",)), source.read(table))
    id_floor = max(output.read_if_any(table).agg(F.max("id")).first()[0] or 0, 0)
    marker_dir.mark(str(id_floor))
    return id_floor
