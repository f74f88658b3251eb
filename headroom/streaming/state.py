"""Where streams keep their state."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
SETTINGS = {
    PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # counting the keys would look each one up once more
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # a task collects the sets of so many groups in a hash map before it has to sort (Spark: 128)
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000",
}


def start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Start a stream whose state grows with its input, such as the ids of all samples.

    Spark's default store holds every key in the executors' heap, in two versions.
    What the session sets itself is kept, and so is the store of an older
    checkpoint.  A stream takes its settings when it starts, so the session's are
    put back.  Its progress reports leave out the number of keys in the state.
    """
    own = spark.conf.getAll
    added = {key: value for key, value in SETTINGS.items() if key not in own}
    try:
        for key, value in added.items():
            spark.conf.set(key, value)
        return writer.start(path)
    finally:
        for key in added:
            spark.conf.unset(key)
