"""A caller's own stateful function over the records of each key, in order.

For rules that no aggregation or window expresses. The function sees one record at a time
and returns the key's new state and any number of output rows; Spark deals the keys out,
sorts each key's records and streams them through the function, so that a task holds one
state and one batch of records, however many records a key has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Step = Callable[[Any, dict], tuple[Any, Iterable[dict]]]


def process_keyed(records: DataFrame, key: str, order: Sequence[str], step: Step, schema: StructType | str) -> DataFrame:
    """Rows that ``step(state, record)`` gives for the records of each ``key`` by ``order``.

    ``step`` returns ``(new state, rows)``, rows as dicts with the fields of ``schema``. The
    state is None at a key's first record. Records without a key are one key of their own.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        fields, current, state = to_arrow_schema(schema), None, None
        for batch in batches:
            found: list[dict] = []
            for record in batch.to_pylist():
                if record[key] != current:
                    current, state = record[key], None
                state, rows = step(state, record)
                found.extend(rows)
            yield pa.RecordBatch.from_pylist(found, fields)

    return records.repartition(key).sortWithinPartitions(key, *order).mapInArrow(run, schema)
