"""Per-trip streaming state that retains only the records needed to process later reports."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, inline
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType


def accumulate_trip_state(
    df: DataFrame, record_type: type, compact: Callable[[list], list]
) -> DataFrame:
    """For each trip in a micro-batch, emit its compacted records from all batches so far.

    ``df`` is a stream of ``trip_id`` and the fields of the named tuple ``record_type``, which must
    be non-null numbers or strings. ``compact`` must return the same result regardless of how
    records are grouped or ordered, and must not return an empty list. It also runs before the
    shuffle as a map-side combine, to reduce skew from hot trips.
    """
    fields = list(record_type._fields)
    df = df.select("trip_id", *fields)
    state_schema = StructType().add("pieces", ArrayType(df.select(*fields).schema))

    # Serialize a trip's records as one JSON string, since each column adds per-trip overhead.
    schema = df.select("trip_id").schema.toNullable().add("packed", "string")

    def pre_aggregate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            by_trip = defaultdict(list)
            for trip_id, *row in zip(
                *(frame[name].tolist() for name in ("trip_id", *fields))
            ):
                by_trip[trip_id].append(record_type(*row))
            rows = [
                (trip_id, json.dumps(compact(records)))
                for trip_id, records in by_trip.items()
            ]
            yield pd.DataFrame(rows, columns=schema.names)

    def update(
        key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        records = [record_type(*row) for row in state.get[0]] if state.exists else []
        for frame in frames:
            incoming = (
                record_type(*row)
                for text in frame["packed"]
                for row in json.loads(text)
            )
            records = compact([*records, *incoming])
        state.update(([tuple(record) for record in records],))
        text = json.dumps([record._asdict() for record in records])
        yield pd.DataFrame([(key[0], text)], columns=schema.names)

    return (
        df.mapInPandas(pre_aggregate, schema)
        .groupBy("trip_id")
        .applyInPandasWithState(
            update, schema, state_schema, "update", GroupStateTimeout.NoTimeout
        )
        .select("trip_id", inline(from_json("packed", state_schema["pieces"].dataType)))
    )
