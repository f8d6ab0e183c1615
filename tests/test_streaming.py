import json
import tempfile

from pyspark.sql import functions as F
from tessera.streaming.state import KeyedState


def test_a_batch_opens_only_the_buckets_of_its_keys(spark):
    kept = KeyedState(spark, f"{tempfile.mkdtemp(prefix='state-')}/orders", "id", buckets=16)
    rows = spark.range(200).withColumn("n", F.col("id") * 2)
    assert kept.of(rows, 0) is None
    kept.keep(rows, 0)
    kept.keep(rows.limit(0), 1)
    one = kept.of(rows.where("id = 7"), 2)
    bucket = {path.split("bucket=")[1].split("/")[0] for path in one.inputFiles()}
    assert len(bucket) == 1 and one.columns == ["id", "n"]
    assert 1 <= one.count() < 60 and one.where("id = 7").collect() == [(7, 14)]
    assert kept.of(rows, 2).count() == 200
    # A retried batch does not see, and replaces, what its first try kept.
    assert kept.of(rows, 0).count() == 0
    kept.keep(rows, 0)
    again = KeyedState(spark, kept.folder, "id", "second", buckets=4)
    assert again.buckets == 16 and again.of(rows, 0).count() == 200
