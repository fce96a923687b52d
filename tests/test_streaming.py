"""The quote upsert stream survives a stop and restart without losing or duplicating rows."""

import os
import tempfile
import time

import pyarrow.parquet as pq

from panelspark.operators.cleaning import settle_quotes
from panelspark.sources.tables import read_table
from panelspark.streaming.quotes import current_quotes, quote_stream, start_quote_upsert


def test_stream_restart_gives_settled_table(spark, sf001):
    source = tempfile.mkdtemp(prefix="panelspark-test-feed-")
    table = pq.read_table(os.path.join(sf001, "quotes_daily.parquet"))
    # Split the feed into several files so the stream sees it in several batches.
    step = max(1, table.num_rows // 6)
    for i, start in enumerate(range(0, table.num_rows, step)):
        pq.write_table(table.slice(start, step), os.path.join(source, f"part-{i:03d}.parquet"))
    target = tempfile.mkdtemp(prefix="panelspark-test-target-") + "/quotes"
    progress = tempfile.mkdtemp(prefix="panelspark-test-progress-") + "/ckpt"

    first = start_quote_upsert(quote_stream(spark, source, max_files_per_trigger=1), target, progress, processing_time="0 seconds")
    deadline = time.time() + 120
    while time.time() < deadline and (first.lastProgress is None or first.lastProgress["batchId"] < 1):
        time.sleep(0.2)
    first.stop()
    partial = current_quotes(spark, target).count()

    second = start_quote_upsert(quote_stream(spark, source, max_files_per_trigger=1), target, progress)
    second.awaitTermination()

    got = current_quotes(spark, target)
    want = settle_quotes(read_table(spark, sf001, "quotes_daily"))
    assert partial <= want.count()
    assert got.count() == got.select("ticker", "date").distinct().count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_single_file_and_folder_give_the_same_table(spark, sf001, tmp_path):
    whole = os.path.join(sf001, "quotes_daily.parquet")
    read_table(spark, sf001, "quotes_daily").repartition(3).write.parquet(f"{tmp_path}/quotes_daily.parquet")
    want = settle_quotes(read_table(spark, sf001, "quotes_daily"))
    for name, source in (("file", whole), ("folder", f"{tmp_path}/quotes_daily.parquet")):
        start_quote_upsert(quote_stream(spark, source), f"{tmp_path}/{name}", f"{tmp_path}/{name}-progress").awaitTermination()
        got = current_quotes(spark, f"{tmp_path}/{name}")
        assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_quotes_without_a_date_are_kept(spark, tmp_path):
    rows = "ticker string, date date, open double, high double, low double, close double, adj_close double, volume long, loaded_at timestamp"
    made_up = spark.sql(
        "SELECT 'A' AS ticker, IF(id = 0, NULL, DATE'2020-01-02') AS date, 1D AS open, 1D AS high, 1D AS low, 1D AS close, "
        "CAST(id AS DOUBLE) AS adj_close, 5L AS volume, timestamp_seconds(id) AS loaded_at FROM range(4)"
    )
    made_up.to(spark.createDataFrame([], rows).schema).repartition(2).write.parquet(f"{tmp_path}/feed")
    start_quote_upsert(quote_stream(spark, f"{tmp_path}/feed", 1), f"{tmp_path}/quotes", f"{tmp_path}/progress").awaitTermination()
    assert sorted((str(r.date), r.adj_close) for r in current_quotes(spark, f"{tmp_path}/quotes").collect()) == [("2020-01-02", 3.0), ("None", 0.0)]
