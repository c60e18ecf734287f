"""Upsert batches into a stored table and diff table snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from firmatlas.functions.text import quoted
from firmatlas.operators.collapse import last_row_by_key
from firmatlas.sources.commits import KeyedTable
from firmatlas.sources.storage import materialize


def upsert(table: KeyedTable, batch: DataFrame, order: Sequence[str]) -> None:
    """Upsert a batch, keeping the existing or incoming row with the highest ``order`` values per key.

    The row kept does not depend on which batch contained it, so batches can arrive in any order
    and reapplying a batch is idempotent.
    """
    key = table.key
    if not table.exists():
        table.commit(last_row_by_key(batch, [key], order))
    elif table.can_patch(batch.count()):
        # For a small batch, only the affected rows are shuffled and rewritten.
        keys = materialize(batch.select(key).distinct())
        affected_rows = table.read().join(keys, key, "left_semi")
        table.replace(
            keys, last_row_by_key(affected_rows.unionByName(batch), [key], order)
        )
    else:
        table.commit(last_row_by_key(table.read().unionByName(batch), [key], order))


def diff_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Compare two snapshots of a table with one row per key, using null-safe equality.

    Returns the changed keys, with a ``change_type`` of ``insert``, ``update`` or ``delete``
    and the full rows as the structs ``old`` and ``new``.
    """
    row_struct = struct(*map(quoted, new.columns))
    joined = old.select(key, row_struct.alias("old")).join(
        new.select(key, row_struct.alias("new")), key, "full"
    )
    change_type = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return joined.filter("NOT old <=> new").withColumn("change_type", expr(change_type))
