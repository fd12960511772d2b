"""Each kind of bad field is counted for its drop and column."""

from cabmetrics.schema import TRIP_COLUMNS
from cabmetrics.sources.csv_drops import drop_parse_failures, read_drop_fields, write_csv_drops

GOOD = "1,2026-03-01 08:00:00,2026-03-01 08:10:00,1,2.5,1,N,161,237,1,12.5,0,0.5,2,0,1,16,2.5"


def with_field(column, value):
    fields = GOOD.split(",")
    fields[TRIP_COLUMNS.index(column)] = value
    return ",".join(fields)


def test_bad_fields_are_counted_where_they_stand(spark, tmp_path):
    # Made-up drops with damaged fields.
    bad = [
        GOOD, GOOD, GOOD + ",extra", "2,2026-03-01 08:00:00", "   ", "",
        with_field("fare_amount", "n/a"), with_field("fare_amount", "NaN"), with_field("fare_amount", '""'),
        with_field("pickup_ts", "03/01/2026 08:00"), with_field("passenger_count", "1.0"),
        with_field("passenger_count", "99999999999"), with_field("store_and_fwd_flag", '"Y"'),
    ]
    drops = {"a.csv": bad, "only header.csv": [], "A.csv": [GOOD]}
    lines = [(name, k + 1, line) for name, rows in drops.items() for k, line in enumerate([",".join(TRIP_COLUMNS), *rows])]
    frame = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    write_csv_drops(frame, str(tmp_path / "drops"))
    found = drop_parse_failures(read_drop_fields(spark, str(tmp_path / "drops")), frame).collect()
    assert len(found) == 3 * 18
    got = {(r.file_name, r.column_name): (r.filled_fields, r.failed_fields, r.failed_share) for r in found}
    failed = {key: value[:2] for key, value in got.items() if value[1]}
    assert failed == {
        ("a.csv", "vendor_id"): (12, 1), ("a.csv", "fare_amount"): (9, 1),
        ("a.csv", "pickup_ts"): (11, 1), ("a.csv", "passenger_count"): (10, 2),
    }
    assert got["a.csv", "passenger_count"][2] == 0.2
    assert got["A.csv", "fare_amount"] == (1, 0, 0.0) and got["only header.csv", "fare_amount"] == (0, 0, None)
