"""A persistent mapping from source ids to gapless surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starmart.model.schema import INT, Field, Table, id_field
from starmart.operators.keys import with_consecutive_keys
from starmart.operators.scd import find_new_rows
from starmart.sources.store import TableStore


def assign_surrogate_keys(
    store: TableStore, table_name: str, df: DataFrame, id_column: str, key_column: str
) -> None:
    """Assign the next keys, in ascending id order, to the ids in ``df`` missing from ``table_name``.

    Existing keys never change. ``batch_no`` increments on each call and records which call assigned
    each key.
    """
    registry = Table(
        table_name, (id_field(id_column), id_field(key_column), Field("batch_no", INT))
    )
    store.create(registry)
    state = store.state(table_name)
    batch_no = state.marks.get("batches", 0) + 1

    new_ids = find_new_rows(
        store.read(table_name), df.select(id_column).distinct(), id_column
    )
    keyed_df = with_consecutive_keys(new_ids, key_column, state.last_key, [id_column])
    change = store.stage(
        table_name, keyed_df.withColumn("batch_no", lit(batch_no)), key=key_column
    )
    store.commit(change.appended().marked(batches=batch_no))
