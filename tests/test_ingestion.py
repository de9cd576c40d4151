"""Feeds staged page by page with stops, from tables and from a stand-in for the service."""

import datetime as dt
import json

import pytest

from larder import schemas
from larder.config import fresh_warehouse_root
from larder.plans import staging_loads as staging
from larder.sources.feed import register_feed_source
from larder.sources.store import Warehouse

# made-up records: several share one time, two share time and id, one is repeated, one is cut off
TIMES = ["2024-04-01 10:00:00.250000"] * 5 + ["2024-04-01 10:00:00.750000"] * 4 + ["2024-04-01 10:00:01.000000", "2024-04-02 09:00:00.000000"]
RECORDS = [(t, json.dumps({"delivery_id": f"d{k // 2}", "order_ts": t[:19], "rate": k % 5})) for k, t in enumerate(TIMES)]
ODD = [RECORDS[3], ("2024-04-01 10:00:00.500000", '{"delivery_id": "d9", "ra')]


class Stopping(Warehouse):
    """Stops every other time between writing rows and writing the cursor."""

    stops = 0

    def write_cursors(self, cursors):
        Stopping.stops += 1
        if Stopping.stops % 2:
            raise KeyboardInterrupt
        super().write_cursors(cursors)


def ingest(spark, root, job, page):
    while True:
        try:
            return job(Stopping(spark, root), page=page)
        except KeyboardInterrupt:
            pass


@pytest.mark.parametrize("page", [4, None])
def test_any_page_size_and_any_stop_give_the_same_rows(spark, page):
    root = fresh_warehouse_root(spark, "ingestion")
    rows = [(dt.datetime.fromisoformat(t), value) for t, value in RECORDS + ODD]
    deliveries = staging.deliveries_from(spark.createDataFrame(rows, schemas.DELIVERIES_ENVELOPE))
    loads = [(k, f"c{k % 7}", json.dumps({"_id": f"c{k % 7}", "name": f"N{k}"})) for k in range(12)] + [(99, "c3", "{cut")]
    couriers = staging.couriers_from(spark.createDataFrame(loads, schemas.COURIERS_ENVELOPE))
    ingest(spark, root, lambda wh, page: staging.ingest_deliveries(wh, deliveries, page), page)
    ingest(spark, root, lambda wh, page: staging.ingest_couriers(wh, couriers, page, start=2), page)
    wh = Warehouse(spark, root)
    assert sorted((str(r.order_ts), r.object_value) for r in staging.staged_delivery_pages(wh).collect()) == sorted((str(dt.datetime.fromisoformat(t)), v) for t, v in RECORDS)
    newest = {courier: value for _, courier, value in loads}
    assert {r.courier_id: r.object_value for r in staging.staged_couriers(wh).collect()} == {c: v for c, v in newest.items() if c > "c1"}
    assert staging.staged_couriers(wh).count() == 5
    assert [r.payload for r in spark.read.parquet(wh.path("quarantine")).collect()] == [ODD[1][1]]
    settings = json.loads(wh.cursor("deliveries").settings)
    assert (settings["last_order_ts"], settings["next_load_ts"]) == ("2024-04-02 09:00:00", "2024-04-02 09:00:01")


def test_new_records_of_the_service_follow_what_is_staged(spark, tmp_path):
    register_feed_source(spark)
    wh = Warehouse(spark, fresh_warehouse_root(spark, "live"))
    records = {"deliveries": [{"delivery_id": f"d{k}", "order_ts": f"2024-04-01 10:00:0{k // 3}"} for k in range(10)], "couriers": [{"_id": f"c{k:02}", "name": "N"} for k in range(45)]}
    for share in (0.5, 1):
        for kind, rows in records.items():
            (tmp_path / kind).write_text("\n".join(map(json.dumps, rows[: int(share * len(rows))])), encoding="utf-8")
        options = lambda kind: {"fetch": "tests.feed_stub:fetch", "endpoint": str(tmp_path / kind)}
        staging.ingest_deliveries(wh, staging.live_deliveries(spark, dt.datetime(2024, 4, 2), **options("deliveries")), start=dt.datetime(2024, 4, 1))
        staging.ingest_couriers(wh, staging.live_couriers(spark, **options("couriers")))
    assert sorted(r.delivery_id for r in staging.staged_delivery_pages(wh).collect()) == [f"d{k}" for k in range(10)]
    assert sorted(r.courier_id for r in staging.staged_couriers(wh).collect()) == [f"c{k:02}" for k in range(45)]
