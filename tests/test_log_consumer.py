"""A log consumer through stops, growth and repeated or broken publishes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regiograph.streaming import topics
from regiograph.streaming.topics import LogConsumer, RecordLog



def drop(spark, path, *values):
    spark.createDataFrame([(v,) for v in values], "v INT").coalesce(1).write.mode("append").parquet(path)


def consumed(consumer):
    return {r["_offset"]: (r.v, r.read_at) for r in consumer.read().collect()}


def test_every_record_once(spark, scratch_dir, monkeypatch):
    incoming = scratch_dir + "/in"
    log = RecordLog(spark, scratch_dir + "/log", ["v"])

    def publish():
        log.publish_files(spark.read.parquet(incoming), ["v"], F.lit("2024-01-01").cast("timestamp"))

    consumer = LogConsumer(log, scratch_dir + "/one", {"v": "bigint"})
    consumer.run()  # nothing was published yet
    with pytest.raises(FileNotFoundError):
        consumer.read()
    drop(spark, incoming, 1, 1, 3)
    publish()
    began = dt.datetime.now()
    consumer.run()
    first = consumed(consumer)
    assert [first[i][0] for i in range(3)] == [1, 1, 3] and all(began <= at <= dt.datetime.now() for _, at in first.values())

    publish()  # the same files again
    assert log.read().count() == 3
    drop(spark, incoming, 2)
    with monkeypatch.context() as m:  # a publish breaks off after its records are written
        m.setattr(topics, "is_finished", lambda *_: 1 / 0 if log.spark.read.parquet(log.data_path).count() > 3 else False)
        with pytest.raises(ZeroDivisionError):
            publish()
    consumer.run()
    assert consumed(consumer) == first
    drop(spark, incoming, 0)  # arrives before the publish is taken up again
    publish()

    with monkeypatch.context() as m:  # the consumer stops before it has written anything
        m.setattr(LogConsumer, "_take", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            consumer.run()
    again = LogConsumer(log, scratch_dir + "/one", {"v": "bigint"})
    again.run()
    again.run()
    second = consumed(again)
    assert {k: second[k] for k in first} == first and [second[i][0] for i in range(3, 5)] == [2, 0] and len(second) == 5
    assert second[3][1] > max(at for _, at in first.values()) and dict(again.read().dtypes)["v"] == "bigint"

    later = LogConsumer(log, scratch_dir + "/two", from_offset=1)
    later.run()
    assert [v for _, (v, _) in sorted(consumed(later).items())] == [1, 3, 2, 0]
