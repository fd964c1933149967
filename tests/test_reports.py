"""CSV reports round-trip exactly, in one file or in sorted part files."""

import glob
import os
import tempfile

import pandas as pd

from fieldwork.sources import reports

ROWS = [
    (1, " leading space", 0.5),
    (2, "trailing space ", None),
    (3, 'doubled "quotes", and a comma', 1.25),
    (4, "accents: é ü ñ", -3.0),
    (5, "line\nbreak", 2.0),
    (6, None, 0.0),
] + [(i, f"row {i}", float(i)) for i in range(7, 60)]
SCHEMA = "position int, title string, score double"


def _parts(path):
    return sorted(glob.glob(os.path.join(path, "part-*.csv")))


def test_single_file_round_trip(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "one")
    back = reports.write_report(df, path, ["position"]).toPandas()
    assert len(_parts(path)) == 1
    want = pd.DataFrame(ROWS, columns=["position", "title", "score"])
    pd.testing.assert_frame_equal(back.sort_values("position").reset_index(drop=True), want, check_dtype=False)


def test_growing_report_is_written_as_sorted_parts(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "many")
    # Tiny data would otherwise be merged into one sorted partition.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        reports.write_report(df, path, ["position"], single_file=False)
    finally:
        spark.conf.set(key, before)
    files = _parts(path)
    assert len(files) > 1
    positions = []
    for f in files:
        part = reports.read_report(spark, f, df.schema).toPandas()
        positions.extend(part["position"].tolist())
    assert positions == sorted(r[0] for r in ROWS)
