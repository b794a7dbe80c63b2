import datetime as dt

from tapline.functions.parse import parse_decimal, parse_integer, parse_iso_wallclock, parse_wallclock, split_fields


def test_split_fields_comma_quotes_and_tabs(spark):
    rows = [
        ('0,2023-01-02 17:15:06,"Bramble, Dry",9.8', ","),
        ('1,x,"the ""big"" punch","13,80"', ","),
        ("a,b,c", ","),
        ("a,b,c,d,", ","),
        ("0\t2023-01-02\tx\t1", "\\t"),
        ("0\t2023-01-02\tx\t1", "\t"),
    ]
    df = spark.createDataFrame(rows, "line string, sep string")
    got = [r.f for r in df.select(split_fields("line", "sep").alias("f")).collect()]
    assert got[0] == ["0", "2023-01-02 17:15:06", "Bramble, Dry", "9.8"]
    assert got[1] == ["1", "x", 'the "big" punch', "13,80"]
    assert len(got[2]) == 3 and len(got[3]) == 5
    assert got[4] == got[5] == ["0", "2023-01-02", "x", "1"]


def test_parse_wallclock_formats(spark):
    rows = [
        ("2023-01-02 17:15:06", "%Y-%m-%d %H:%M:%S"),
        ("3-5-2024 9:05", "%m-%d-%Y %H:%M"),
        ("03-05-2024 09:05", "%m-%d-%Y %H:%M"),
        ("2023-31-13 19:50:42", "%Y-%m-%d %H:%M:%S"),
        ("2023-02-30 10:00:00", "%Y-%m-%d %H:%M:%S"),
        ("2023-01-05T20:21:05", "%Y-%m-%d %H:%M:%S"),
        ("2023-01-05 20:21:60", "%Y-%m-%d %H:%M:%S"),
        (None, "%Y-%m-%d %H:%M:%S"),
    ]
    df = spark.createDataFrame(rows, "t string, f string")
    got = [r.p for r in df.select(parse_wallclock("t", "f").alias("p")).collect()]
    assert got[0] == dt.datetime(2023, 1, 2, 17, 15, 6)
    assert got[1] == got[2] == dt.datetime(2024, 3, 5, 9, 5)
    assert got[3:] == [None] * 5


def test_wallclock_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("03-14-2021 02:30", "%m-%d-%Y %H:%M")], "t string, f string")
        got = df.select(parse_wallclock("t", "f").cast("string").alias("p")).first().p
        assert got == "2021-03-14 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_iso_and_numbers(spark):
    df = spark.createDataFrame(
        [("2023-01-04T01:07:17", "12.8", " 12 "), ("2023-01-04T01:07:17Z", "13,80", "12 units"),
         ("2023-01-04 01:07:17", "NaN", "3.5"), ("2023-01-04T01:07:17ZZ", "-4", "-1")],
        "t string, a string, s string")
    got = df.select(parse_iso_wallclock("t").alias("t"), parse_decimal("a").alias("a"),
                    parse_integer("s").alias("s")).collect()
    assert [r.t is not None for r in got] == [True, True, False, False]
    assert [r.a for r in got] == [12.8, None, None, -4.0]
    assert [r.s for r in got] == [12, None, None, -1]
