import datetime as dt

from tapline.sources import pos

# Made-up API batches, including a cut-off body and dirty sale elements.
BATCHES = [
    (1, "iron rook", '{"location": "IRON ROOK", "sales": [{"sold_at": "2023-01-04T01:07:17", "drink": "velvet anchor", '
                     '"amount": 12.8}, {"sold_at": "2023-01-04T02:00:00Z", "drink": "Velvet Anchor", "amount": "6.10"}]}'),
    (2, "iron rook", '{"location": "Iron Rook", "sales": [{"sold_at": "2023-01-04T01:07:17", "drink": "VELVET ANCHOR", '
                     '"amount": 12.8}, {"sold_at": "2023-01-05T01:00:00", "drink": null, "amount": 3}, '
                     '{"sold_at": "2023-01-05T01:00:00", "drink": "x", "amount": 0}, '
                     '{"sold_at": "2023-01-05T01:00:00", "drink": "y"}]}'),
    (3, "iron rook", '{"location": "IRON ROOK", "sales": [{"sold_at": "20'),
    (4, "iron rook", '{"location": "IRON ROOK", "sales": []}'),
]


def frame(spark, rows=BATCHES):
    data = [(b, bar, dt.datetime(2023, 1, 4), dt.datetime(2023, 1, 4), body) for b, bar, body in rows]
    return spark.createDataFrame(data, "batch_id bigint, bar string, sent_at timestamp_ntz, "
                                       "received_at timestamp_ntz, body string")


def test_sales_and_reasons(spark):
    df = frame(spark)
    sales = {tuple(r) for r in pos.api_sales(pos.sale_records(df)).collect()}
    assert sales == {
        (dt.datetime(2023, 1, 4, 1, 7, 17), "Velvet Anchor", 12.8, "Iron Rook"),
        (dt.datetime(2023, 1, 4, 2, 0, 0), "Velvet Anchor", 6.1, "Iron Rook"),
    }
    reasons = sorted(r.reason for r in pos.sale_records(df).where("reason is not null").collect())
    assert reasons == ["amount:gt_0", "amount:not_null", "drink:not_null"]


def test_unreadable_body_rejected_whole(spark):
    rejects = pos.body_rejects(frame(spark)).collect()
    assert [(r.batch_id, r.location) for r in rejects] == [(3, "Iron Rook")]


def test_sale_times_are_matched_once_and_cut_at_fixed_places(spark):
    at = dt.datetime(2024, 1, 1)
    body = '{"location": "a bar", "sales": [{"sold_at": "2024-02-29T10:20:30Z", "drink": "gin fizz", "amount": 5}]}'  # made up
    rows = [(1, "a bar", at, at, body), (2, "a bar", at, at, '{"sales": {}}'), (3, "a bar", at, at, '{"sales": null}')]
    batches = spark.createDataFrame(rows, "batch_id long, bar string, sent_at timestamp_ntz, received_at timestamp_ntz, body string")
    records = pos.sale_records(batches)
    assert [(r.time, r.drink, r.amount) for r in records.collect()] == [(dt.datetime(2024, 2, 29, 10, 20, 30), "Gin Fizz", 5.0)]
    assert "regexp_extract(" not in records._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.batch_id for r in pos.body_rejects(batches).collect()) == [2, 3]
