import datetime as dt

from larder.plans.catchup import cursor_before, not_passed


def test_a_cursor_holds_for_all_days_after_the_last(spark):
    day = lambda text: (dt.date.fromisoformat(text), dt.datetime.fromisoformat(text))
    seen = spark.createDataFrame([day("2024-01-01"), day("2024-01-05")], "day date, time timestamp")
    asked = [("2024-01-01", "2023-12-01"), ("2024-01-03", "2024-01-02"), ("2024-01-06", "2024-01-04"), ("2026-06-01", "2024-01-04"), ("2026-06-01", "2024-01-06")]
    rows = spark.createDataFrame([(day(a)[0], day(b)[1]) for a, b in asked], "day date, time timestamp")
    kept = not_passed(rows, cursor_before(seen, "day", "time"), "day", "time")
    assert kept.columns == ["day", "time"]
    assert sorted((str(r.day), str(r.time.date())) for r in kept.collect()) == [asked[0], asked[1], asked[4]]
