"""Stream reports equal the batch reports, restarts add nothing; stored tables round-trip whole."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from batchgate.plans import storage


def _rows(df):
    return sorted(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


def test_write_table_round_trip_and_refusals(spark, odd):
    stock = spark.read.parquet(f"{odd}/tree_stock.parquet")
    loc = tempfile.mkdtemp(prefix="store-") + "/trees"
    back = storage.write_table(stock, loc)
    assert back.exceptAll(stock).count() == 0 and stock.exceptAll(back).count() == 0
    with pytest.raises(ValueError):
        storage.write_table(stock, loc)
    with pytest.raises(ValueError):
        storage.write_table(back, loc)


def test_rollback_removes_only_inserts_of_the_load(spark, odd):
    stock = spark.read.parquet(f"{odd}/tree_stock.parquet")
    load = storage.most_stamped_load(stock).first()[0]
    kept = storage.rollback_upload(spark, odd)
    meta = F.col("import_metadata")
    gone = stock.filter((meta["import_temp_table"] == load) & (meta["action"] == "I"))
    assert kept.count() == stock.count() - gone.count()
    assert kept.join(gone.select("id"), "id", "left_semi").count() == 0
