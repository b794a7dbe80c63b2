import datetime as dt

from tapline.sources import till

FEEDS = [
    # file_id, location, file_path, sep, has_header, index_col, drop_columns, time, drink, amount, format, received
    (1, "velvet anchor", "landing/va/2023-01-02/till_1.csv", ",", True, 0, [], "időpont", "tétel", "összeg",
     "%Y-%m-%d %H:%M:%S", dt.datetime(2023, 1, 10)),
    (2, "Silent Key", "landing/sk/2023-01-02/till_2.tsv", "\\t", False, None, ["0"], "1", "2", "3",
     "%Y-%m-%d %H:%M:%S", dt.datetime(2023, 1, 10)),
    (3, "gilded heron", "landing/gh/2023-01-02/till_3.csv", ",", True, 0, [], "time", "drink", "amount",
     "%m-%d-%Y %H:%M", dt.datetime(2023, 1, 10)),
    (4, "empty bar", "landing/eb/2023-01-02/till_4.csv", ",", True, 0, [], "time", "drink", "amount",
     "%m-%d-%Y %H:%M", dt.datetime(2023, 1, 10)),
]
FEED_SCHEMA = (
    "file_id bigint, location string, file_path string, sep string, has_header boolean, index_col int, "
    "drop_columns array<string>, time_column string, drink_column string, amount_column string, "
    "time_format string, received_at timestamp_ntz"
)
# Made-up till lines covering each dialect and each fault the reader must handle.
LINES = [
    (1, 1, "\ufeff,időpont,tétel,összeg"),
    (1, 2, "0,2023-01-02 17:15:06,Electric Mule,4.90"),
    (1, 3, "1,2023-01-02 17:15:06,electric mule,4.90"),
    (1, 4, '2,2023-01-02 18:00:00,"Bramble, Dry","13,80"'),
    (1, 5, "3,2023-31-13 19:50:42,dusky daisy,14.25"),
    (1, 6, "4,2023-01-02 19:00:00,NA,5"),
    (1, 7, "5,2023-01-02 19:00:00,pat's 3rd,0\r"),
    (1, 8, ""),
    (1, 9, "6,2023-01-02 20:00:00,the \"big\",7.5,x"),
    (2, 1, "0\t2023-01-03 18:52:27\tsalted fizz\t12.60"),
    (2, 2, "1\t2023-01-03 18:52:27\tSALTED FIZZ\tN/A"),
    (2, 3, "2\t2023-01-03T18:52:27\tsalted fizz\t12.60"),
    (3, 1, ",time,drink,amount"),
    (3, 2, "0,3-5-2024 9:05,old-fashioned sling,16.9"),
    (3, 3, "1,03-05-2024 09:05,Old-Fashioned Sling,16.9"),
    (3, 4, "2,03-05-2024 09:06,,16.9"),
    (3, 5, "3,,iron nog,-2"),
]


def frames(spark, lines=LINES, feeds=FEEDS, copies=()):
    rows = [(100 + i, f, "feed", n, text, dt.datetime(2023, 1, 10)) for i, (f, n, text) in enumerate(lines)]
    rows += [rows[i] for i in copies]
    tl = spark.createDataFrame(rows, "line_id bigint, file_id bigint, feed string, line_no int, line string, "
                                     "received_at timestamp_ntz")
    return tl, spark.createDataFrame(feeds, FEED_SCHEMA)


def test_reasons_and_passing(spark):
    tl, ff = frames(spark)
    rec = {(r.file_id, r.line_no): r for r in till.till_records(tl, ff).collect()}
    assert not rec[(1, 1)].is_data and not rec[(1, 8)].is_data and not rec[(3, 1)].is_data
    assert rec[(1, 2)].passes and rec[(1, 2)].location == "Velvet Anchor"
    assert rec[(1, 4)].reason == "amount:type"
    assert rec[(1, 5)].reason == "time:type"
    assert rec[(1, 6)].reason == "drink:not_null"
    assert rec[(1, 7)].reason == "amount:gt_0" and rec[(1, 7)].drink == "Pat'S 3Rd"
    assert rec[(1, 9)].reason == "line:shape"
    assert rec[(2, 1)].passes and rec[(2, 1)].time == dt.datetime(2023, 1, 3, 18, 52, 27)
    assert rec[(2, 2)].reason == "amount:not_null"
    assert rec[(2, 3)].reason == "time:type"
    assert rec[(3, 2)].passes and rec[(3, 2)].time == dt.datetime(2024, 3, 5, 9, 5)
    assert rec[(3, 4)].reason == "drink:not_null"
    assert rec[(3, 5)].reason == "time:not_null"


def test_sales_dedup_after_title_case(spark):
    tl, ff = frames(spark, copies=(1, 1, 9))
    sales = {tuple(r) for r in till.till_sales(till.till_records(tl, ff)).collect()}
    # Two spellings of one sale collapse into one row; lines landed twice add nothing.
    assert (dt.datetime(2023, 1, 2, 17, 15, 6), "Electric Mule", 4.9, "Velvet Anchor") in sales
    assert (dt.datetime(2024, 3, 5, 9, 5), "Old-Fashioned Sling", 16.9, "Gilded Heron") in sales
    assert len(sales) == 3


def test_file_layout_positions(spark):
    tl, ff = frames(spark)
    lay = {r.file_id: r for r in till.file_layouts(ff, tl).collect()}
    assert (lay[1].time_pos, lay[1].drink_pos, lay[1].amount_pos) == (1, 2, 3)
    assert (lay[2].time_pos, lay[2].drink_pos, lay[2].amount_pos) == (1, 2, 3)
    assert lay[4].time_pos is None
