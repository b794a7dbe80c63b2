import datetime as dt
import json

from tapline.plans import reports, staging
from tapline.sources import menu

T0 = dt.datetime(2023, 1, 2, 4, 0)


def glass_list(glasses):
    return json.dumps({"drinks": [{"strGlass": g} for g in glasses]})


def drinks(names):
    return json.dumps({"drinks": [{"strDrink": n, "strDrinkThumb": "t", "idDrink": "1"} for n in names]})


def responses(spark, rows):
    data = [(i + 1, T0 + dt.timedelta(minutes=i), ep, key, f"u/{key}", status, body)
            for i, (ep, key, status, body) in enumerate(rows)]
    return spark.createDataFrame(data, "response_id bigint, fetched_at timestamp_ntz, endpoint string, "
                                       "request_key string, url string, status int, body string")


def test_api_extractor_case(spark):
    # Three glass records: rename strGlass to glass and title-case across a hyphen.
    r = responses(spark, [("list_glasses", None, 200, glass_list(["Cocktail glass", "old-fashioned Glass", "Whiskey glass"]))])
    assert [x.glass for x in staging.glass_stage_of(r).orderBy("glass").collect()] == [
        "Cocktail Glass", "Old-Fashioned Glass", "Whiskey Glass"]


def test_case_variants_stay_and_latest_usable_list_wins(spark):
    r = responses(spark, [
        ("list_glasses", None, 200, glass_list(["tall cup"])),
        ("list_glasses", None, 200, glass_list(["tall cup", "TALL CUP", "tall cup", "jar"])),
        ("list_glasses", None, 500, "<html>error</html>"),
        ("list_glasses", None, 200, '{"other": 1}'),
    ])
    assert sorted(x.glass for x in staging.glass_stage_of(r).collect()) == ["Jar", "Tall Cup", "Tall Cup"]


def test_menu_uses_latest_usable_call_per_listed_glass(spark):
    r = responses(spark, [
        ("list_glasses", None, 200, glass_list(["tall cup", "jar", "mug"])),
        ("drinks_by_glass", "tall cup", 200, drinks(["old fizz"])),
        ("drinks_by_glass", "tall cup", 200, drinks(["new fizz", "new fizz", "NEW FIZZ"])),
        ("drinks_by_glass", "tall cup", 500, "<html/>"),
        ("drinks_by_glass", "jar", 200, '{"drinks": null}'),
        ("drinks_by_glass", "mug", None, None),
        ("drinks_by_glass", "Jar", 200, drinks(["unlisted key"])),
    ])
    got = sorted(tuple(x) for x in staging.menu_stage_of(r).collect())
    assert got == [("Tall Cup", "New Fizz"), ("Tall Cup", "New Fizz")]


def test_response_reasons(spark):
    r = responses(spark, [
        ("drinks_by_glass", "a", None, None),
        ("drinks_by_glass", "b", 500, "<html/>"),
        ("drinks_by_glass", "c", 200, '{"drinks": [{"strDrink": "x"'),
        ("drinks_by_glass", "d", 200, '{"nothing": []}'),
        ("drinks_by_glass", "e", 200, '{"drinks": "text"}'),
        ("drinks_by_glass", "f", 200, '{"drinks": null}'),
        ("drinks_by_glass", "g", 200, drinks(["x"])),
    ])
    got = {x.request_key: x.reason for x in menu.response_checks(r).collect()}
    assert got == {"a": "timeout", "b": "http_error", "c": "not_json", "d": "no_drinks", "e": "no_drinks",
                   "f": None, "g": None}


def test_live_fetch_then_stage(spark, work):
    from tapline.plans.staging import fetch_menu_responses

    def transport(url, timeout):
        # Made-up drinks API: a glass list and one drink per glass, answered from the URL.
        # Self-contained, because executors run it without this test module.
        import json as j

        if url.endswith("list"):
            return 200, j.dumps({"drinks": [{"strGlass": "tall cup"}, {"strGlass": "a&b"}]})
        glass = url.rsplit("=", 1)[1]
        return 200, j.dumps({"drinks": [{"strDrink": f"fizz of {glass}", "strDrinkThumb": "t", "idDrink": "1"}]})

    store = f"{work}/responses"
    stored = fetch_menu_responses(spark, "https://api.invalid/list.php?g=list",
                                  "https://api.invalid/filter.php?g={glass}", store, transport=transport, partitions=2)
    assert stored.count() == 3
    menu_rows = sorted(tuple(r) for r in staging.menu_stage_of(stored).collect())
    assert menu_rows == [("A&B", "Fizz Of A%26B"), ("Tall Cup", "Fizz Of Tall+Cup")]


def test_rounds_are_stored_as_several_reads_follow(spark):
    r = responses(spark, [
        ("list_glasses", None, 200, glass_list(["jar"])),
        ("drinks_by_glass", "jar", 200, drinks(["old fizz"])),
        ("drinks_by_glass", "jar", 200, drinks(["gin fizz", "GIN FIZZ"])),
    ])
    glasses, pairs = reports.round_menus(r)
    assert all("fetched_at" not in df._jdf.queryExecution().optimizedPlan().toString() for df in (glasses, pairs))
    assert [tuple(x) for x in glasses.collect()] == [(T0, 1, "Jar")]
    assert [tuple(x) for x in pairs.collect()] == [(T0, 1, "Jar", "Gin Fizz")]
