"""A wide table with made-up cells, among them zeros, empty cells and foreign columns."""

import datetime as dt

from panelspark.operators.reshape import stack_wide


def test_stack_wide(spark):
    columns = "id string, `2020-02-29_tna` double, `2020-01-31_ret` double, note string, `2020-01-31_tna` double"
    wide = spark.createDataFrame([("a", 5.0, 0.0, "x", None), ("b", None, None, "y", None)], columns)
    rows = {tuple(r) for r in stack_wide(wide, "id", ["ret", "tna"]).collect()}
    assert rows == {("a", dt.date(2020, 1, 31), 0.0, None), ("a", dt.date(2020, 2, 29), None, 5.0)}
    assert stack_wide(wide.select("id", "note"), "id", ["ret", "tna"]).count() == 0
