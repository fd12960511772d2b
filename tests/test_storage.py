import os
import uuid

import pytest
from pyspark.sql import functions as F

from cabmetrics.storage import tables
from cabmetrics.storage.tables import WriteMismatch


def _dir(tmp_path, name):
    return str(tmp_path / name)


def test_evolving_schema_keeps_union_of_columns(spark, tmp_path):
    v1, v2 = _dir(tmp_path, "v1"), _dir(tmp_path, "v2")
    spark.createDataFrame([(1, "x"), (2, "y")], "a int, b string").write.parquet(v1)
    new = spark.createDataFrame([(3, 3.5)], "a int, c double")
    out = tables.write_evolving_schema(spark, new, v1, v2)
    assert out.columns == ["a", "b", "c"]
    assert [tuple(r) for r in out.collect()] == [(3, None, 3.5)]
    # The first version is untouched.
    assert spark.read.parquet(v1).count() == 2


def test_partitioned_overwrite_leaves_only_new_partitions(spark, tmp_path):
    path = _dir(tmp_path, "t")
    df = spark.range(70).withColumn("pickup_day_of_week", (F.col("id") % 7 + 1).cast("int"))
    assert tables.write_partitioned(df, path) == 70
    assert len([d for d in os.listdir(path) if d.startswith("pickup_day_of_week=")]) == 7
    tables.write_partitioned(df.filter("pickup_day_of_week = 1"), path)
    assert [d for d in os.listdir(path) if d.startswith("pickup_day_of_week=")] == ["pickup_day_of_week=1"]
    assert spark.read.parquet(path).count() == 10


def test_register_only_if_absent_and_partitions_visible(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    p1, p2 = _dir(tmp_path, "p1"), _dir(tmp_path, "p2")
    df = spark.range(14).withColumn("pickup_day_of_week", (F.col("id") % 7 + 1).cast("int"))
    tables.write_partitioned(df, p1)
    tables.write_partitioned(df.limit(3), p2)
    assert tables.register_table(spark, name, p1) is True
    assert spark.table(name).count() == 14
    assert tables.register_table(spark, name, p2) is False
    assert spark.table(name).count() == 14


def test_publish_replaces_contents_under_the_name(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    df = spark.range(21).withColumn("pickup_day_of_week", (F.col("id") % 7 + 1).cast("int"))
    check = tables.publish_table(spark, df, name, _dir(tmp_path, "a"))
    assert check.matches and check.stored_rows == 21
    tables.publish_table(spark, df.filter("id < 5"), name, _dir(tmp_path, "b"))
    assert spark.table(name).count() == 5
    # A repeated run into an existing folder fails before the name moves.
    with pytest.raises(Exception):
        tables.publish_table(spark, df, name, _dir(tmp_path, "b"))
    assert spark.table(name).count() == 5


def test_write_check_mismatch_is_an_error():
    check = tables.WriteCheck(10, 9)
    assert not check.matches
    assert "wrote 10" in str(WriteMismatch(check))


def test_failed_switch_keeps_the_previous_table_readable(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    df = spark.range(21).withColumn("pickup_day_of_week", (F.col("id") % 7 + 1).cast("int"))
    tables.publish_table(spark, df, name, _dir(tmp_path, "a"))
    before = spark.table(name)
    with pytest.raises(Exception):
        tables.point_name(spark, name, _dir(tmp_path, "missing"))
    assert spark.table(name).count() == 21
    tables.publish_table(spark, df.filter("id < 5"), name, _dir(tmp_path, "b"))
    assert tables.table_location(spark, name) == _dir(tmp_path, "b")
    # A frame read before the switch keeps its rows.
    assert before.count() == 21 and spark.table(name).count() == 5


def test_name_of_a_registered_table_can_be_pointed_elsewhere(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.range(3).write.parquet(_dir(tmp_path, "a"))
    spark.range(4).write.parquet(_dir(tmp_path, "b"))
    assert tables.register_table(spark, name, _dir(tmp_path, "a"), partitioned=False)
    assert tables.table_location(spark, name).endswith("/a")
    tables.point_name(spark, name, _dir(tmp_path, "b"))
    assert spark.table(name).count() == 4
