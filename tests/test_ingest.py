"""Collector CSV lines and exported series lines: parsing rules and the file reader."""

import datetime as dt
import os
import tempfile

from headroom.sources import csv_lines, exports

HEADER = "cbu,phub,cmts,macdomain,ts,capacity,traffic,extra"

# collector lines made up for the test, with the usual faults
FILE_A = [
    HEADER,
    "NB1,QX41,cm12.wexl,DOM 8,03/01/2018 00:00,100,10,0.1",
    "NB1,QX41,cm12.wexl,DOM 8,03/01/2018 12:00,100,30,0.3",
    "NB1,QX41,cm12.wexl,DOM 8,03/02/2018 00:00,120,50,0.4,ignored",
    "XX9,QX41,cm12.wexl,DOM 8,03/02/2018 12:00,100,70,0.7",
    "NB1,QX41,cm12.wexl,DOM 8,03/03/2018 00:00,100,-5,0.0",
    HEADER,
    "NB1,QX41,cm12.wexl,DOM 8,03/04/2018 00:00,100,99",
    "NB1,QX41,cm12.wexl,DOM 8,03/04/2018 06:00,100,99,",
    "NB2,QZ15,cm30.orvn,DOM 31,03/05/2018 00:00,200,80,0.4",
    "NB1,QX41,cm12.wexl,DOM 8,3/1/2018 10:00, 100 ,abc,0.1",
    "NB1,QX41,cm12.wexl,DOM 8,02/30/2018 10:00,100,1,0.1",
    "NB1,QX41,cm12.wexl,DOM 8,3/1/2018 10:00, 100.0 ,7,0.1\r",
    "",
    HEADER + "\r",
]
FILE_B = [HEADER]


def lines_df(spark):
    rows = [("a.csv", i, v) for i, v in enumerate(FILE_A)] + [("b.csv", i, v) for i, v in enumerate(FILE_B)]
    return spark.createDataFrame(rows, "file_name string, line_no int, value string")


def test_scan_drops_headers_wherever_they_occur(spark):
    got = {(r.file_name, r.line_no) for r in csv_lines.scan(lines_df(spark)).collect()}
    assert ("a.csv", 0) not in got and ("a.csv", 6) not in got and ("b.csv", 0) not in got
    assert ("a.csv", 13) in got and ("a.csv", 14) in got      # blank line and header with CR stay


def test_headers_too_large_to_broadcast_are_joined(spark):
    rows = lines_df(spark)
    assert sorted(csv_lines.scan(rows, broadcast_bytes=0).collect()) == sorted(csv_lines.scan(rows).collect())


def test_slashes_after_the_date_do_not_matter(spark):
    stamps = {"3/1/2018 a/b": dt.date(2018, 3, 1), "3/1/2018 a/2016": dt.date(2018, 3, 1), "2/29/2018 a/2016": None, "2/29/2016 1/2": dt.date(2016, 2, 29)}
    rows = [("a.csv", 0, HEADER)] + [("a.csv", i + 1, f"NB1,QX41,cm12.wexl,DOM 8,{s},1,2,3") for i, s in enumerate(stamps)]
    good = csv_lines.good_rows(csv_lines.parse(spark.createDataFrame(rows, "file_name string, line_no int, value string")))
    assert {r.ts: r.day for r in good.collect()} == {s: d for s, d in stamps.items() if d}


def test_parse_keeps_good_lines_and_quarantines_bad_ones(spark):
    parsed = csv_lines.parse(lines_df(spark))
    good = {r.line_no: r for r in csv_lines.good_rows(parsed).collect()}
    bad = {r.line_no: r.reason for r in csv_lines.bad_lines(parsed).collect()}
    assert sorted(good) == [1, 2, 3, 4, 5, 9, 12]
    # a header followed by a carriage return is not the header: it fails as a number line
    assert bad == {10: "bad_number", 11: "bad_date", 14: "bad_number"}
    assert good[3].capacity == 120.0 and good[5].traffic == -5.0
    assert good[12].day == dt.date(2018, 3, 1) and good[12].capacity == 100.0
    assert good[9].phub == "QZ15" and good[1].ts == "03/01/2018 00:00"


def test_header_only_file_gives_no_rows(spark):
    rows = spark.createDataFrame([("b.csv", 0, HEADER)], "file_name string, line_no int, value string")
    assert csv_lines.good_rows(csv_lines.parse(rows)).count() == 0


def test_file_reader_numbers_lines_and_keeps_carriage_returns(spark):
    d = tempfile.mkdtemp(prefix="headroom-lines-")
    with open(os.path.join(d, "a.csv"), "w", newline="") as f:
        f.write("\n".join(FILE_A) + "\n")
    with open(os.path.join(d, "b.csv"), "w", newline="") as f:
        f.write("\n".join(FILE_B) + "\n")
    got = {(os.path.basename(r.file_name), r.line_no): r.value for r in csv_lines.read_text_lines(spark, d).collect()}
    want = {("a.csv", i): v for i, v in enumerate(FILE_A)}
    want.update({("b.csv", i): v for i, v in enumerate(FILE_B)})
    assert got == want


def test_ingest_writes_both_tables_and_reruns_replace_them(spark):
    out = tempfile.mkdtemp(prefix="headroom-ingest-")
    for _ in range(2):
        good, bad = csv_lines.ingest(lines_df(spark), out)
    assert spark.read.parquet(good).count() == 7
    assert spark.read.parquet(bad).count() == 3


# exported lines made up for the test
EXPORTS = [
    ("exports/peak/NB1/QX41/cm12.wexl/DOM 8/_actual/part-00000", 0, "03/01/2018,20.5"),
    ("exports/peak/NB1/QX41/cm12.wexl/DOM 8/_actual/part-00000", 1, "3/2/2018, 1.2345E+07 "),
    ("exports/peak/NB1/QX41/cm12.wexl/DOM 8/_actual/part-00000", 2, "03/01/2018,20.5"),
    ("exports/trend/NB1/QX41/cm12.wexl/DOM 8/_actual/part-00000", 0, "2/31/2017,10"),
    ("exports/peak/NB1/QX41/cm12.wexl/CATV/MAC 5/_actual/part-00001", 0, "03/05/2018,NaN"),
    ("exports/peak/NB1/QX41/cm12.wexl/CATV/MAC 5/_actual/part-00001", 1, "no comma here"),
    ("exports/peak/NB1/QX41/cm12.wexl/CATV/MAC 5/_actual/part-00001", 2, "03/06/2018,abc"),
    ("exports/peak/NB1/QX41/cm12.wexl/CATV/MAC 5/_actual/part-00001", 3, "03/07/2018,7"),
]


def test_export_lines(spark):
    df = spark.createDataFrame(EXPORTS, "path string, line_no int, value string")
    good = {(r.path[-5:], r.line_no): r for r in exports.load(df).collect()}
    bad = {(r.path[-5:], r.line_no): r.reason for r in exports.errors(df).collect()}
    assert len(good) == 4 and good[("00000", 1)].value == 12345000.0
    assert good[("00001", 3)].macdomain == "CATV/MAC 5" and good[("00001", 3)].root == "exports/peak"
    assert bad == {("00000", 0): "bad_date", ("00001", 0): "bad_value", ("00001", 1): "bad_format",
                   ("00001", 2): "bad_value"}


def test_export_ingest_writes_series_and_quarantine(spark):
    df = spark.createDataFrame(EXPORTS, "path string, line_no int, value string")
    out = tempfile.mkdtemp(prefix="headroom-exports-")
    for _ in range(2):
        good, bad = exports.ingest(df, out)
    assert spark.read.parquet(good).count() == 4 and spark.read.parquet(bad).count() == 4


def test_file_reader_numbers_lines_across_many_blocks(spark):
    d = tempfile.mkdtemp(prefix="headroom-blocks-")
    # a made-up collector file large enough to be split into many small blocks
    lines = [HEADER] + [f"NB1,QX41,cm12.wexl,DOM 8,03/{1 + i % 28:02d}/2018 00:00,100,{i},0.1"
                        for i in range(3000)]
    with open(os.path.join(d, "big.csv"), "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        df = csv_lines.read_text_lines(spark, d)
        assert df.select("file_name").rdd.getNumPartitions() > 10
        got = {r.line_no: r.value for r in df.collect()}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert got == dict(enumerate(lines))
