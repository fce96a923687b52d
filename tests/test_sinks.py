"""Tables come back from their files as they were."""

from panelspark.session import output_path
from panelspark.sources.sinks import write_csv


def test_csv_keeps_every_text(spark):
    # Made up to be hard on a CSV file.
    texts = [" a ", "", None, "x\ny", "\r\nz", 'q"uo,te', '""', '"', "\\", '\\"', "\\N", "null", "é€"]
    rows = spark.createDataFrame([(i, t, None if i % 3 else i / 7) for i, t in enumerate(texts)], "i int, text string, x double")
    back = write_csv(rows, output_path(spark, "csv_test"))
    assert back.schema == rows.schema
    assert sorted(back.collect()) == sorted(rows.collect())
