"""A paged API read in several runs. Bars, pages and answers are made up for the tests."""

import json
import os

import pytest

from tapline.plans.switchover import page_sales
from tapline.sources.paged import read_new_pages


def made_up_api(log, pages, field="sales"):
    """A transport that notes every page requested as a file of its own; page n of a bar has one sale of n."""

    def answer(url, timeout, token):
        assert token == "secret for tests"
        if url == "api:feeds":
            return 200, json.dumps({"pages": pages})
        _, bar, page = url.split(":")
        os.makedirs(log, exist_ok=True)
        with open(f"{log}/{bar}-{page}", "x"):  # fails if it was requested before
            return 200, json.dumps({"location": bar, field: [{"sold_at": "2024-01-01T10:00:00", "drink": "mule", "amount": int(page) + 1}]})

    return {"feeds_url": "api:feeds", "feeds_field": "pages", "page_url": "api:{feed}:{page}", "data_field": "sales",
            "request": {"transport": answer, "token": "secret for tests"}}


def test_each_page_is_requested_once(spark, work):
    runs = [{"a": 2, "b": 1}, {"a": 2, "b": 1}, {"a": 120, "b": 1, "c": 1}]
    for pages in runs:
        found = read_new_pages(spark, made_up_api(f"{work}/log", pages), f"{work}/api")
        expected = {(bar, float(n)) for bar, last in pages.items() for n in range(1, last + 1)}
        assert {(r.location.lower(), r.amount) for r in page_sales(found).collect()} == expected and found.count() == len(expected)


def test_answer_without_its_field_fails_and_is_read_later(spark, work):
    with pytest.raises(Exception, match="lacks sales"):
        read_new_pages(spark, made_up_api(f"{work}/log", {"a": 1}, field="other"), f"{work}/api")
    assert read_new_pages(spark, made_up_api(f"{work}/again", {"a": 1}), f"{work}/api").count() == 1
