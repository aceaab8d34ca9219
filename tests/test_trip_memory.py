"""Test that trip records are packed into one column and round-trip through streaming state."""

import re
from collections import namedtuple

from tests.watching import plan_of
from waylake.streaming.trip_memory import accumulate_trip_state


def test_records_round_trip_in_one_column_without_precision_loss(
    session_with, tmp_path
):
    spark = session_with({"spark.sql.shuffle.partitions": 1})
    schema = "trip_id string, time bigint, name string, share double"
    rows = [
        ("a", 2**62 + 1, 'ñ😀"\\\0', 0.1 + 0.2),
        ("a", -1, "", 1e-300),
        ("", 0, "x", 2.0),
    ]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
    stateful_df = accumulate_trip_state(
        stream_df, namedtuple("Piece", "time name share"), sorted
    )
    actual = []
    assert re.search(r"WithState update\(trip_id#\d+, \w+#\d+\)", plan_of(stateful_df))
    writer = stateful_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{tmp_path}/state"
    )
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: actual.extend(batch_df.collect())
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert sorted(actual) == sorted(rows)
