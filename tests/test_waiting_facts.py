"""Facts staged before their order, day by day, in one go, repeated and stopped."""

import datetime as dt
import random

import pytest

from larder.config import fresh_warehouse_root
from larder.plans.waiting_facts import load_known_facts
from larder.sources.store import Warehouse

START = dt.date(2024, 4, 1)


def day(n):
    return None if n is None else START + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up facts and orders, seen by runs of ten days; some orders never come, some facts have no arrival time."""
    chosen = random.Random(5)
    orders = {f"o{k}": chosen.randrange(10) for k in range(40)}
    facts = [(f"o{chosen.randrange(50)}", f"p{k}", chosen.choice([None, *range(10)]), k) for k in range(200)]
    expected = {}
    for order, item, first, value in facts:
        if order in orders:
            seen = orders[order]
            expected[order, item] = (day(seen if first is None else first), day(seen if first is None else max(first, seen)), value)
    rows = spark.createDataFrame([(o, i, day(f), v) for o, i, f, v in facts], "order_key string, item string, first_run date, value int")
    return rows, spark.createDataFrame([(o, day(d)) for o, d in orders.items()], "order_key string, order_run date"), expected


def loaded(df):
    rows = df.collect()
    assert len({(r.order_key, r.item) for r in rows}) == len(rows)  # nothing is loaded twice
    return {(r.order_key, r.item): (r.first_run, r.loaded_run, r.value) for r in rows}


@pytest.mark.parametrize("runs", [[9], [0, 4, 4, 5, 3, 9, 9]])
def test_any_runs_load_each_fact_once(spark, tables, runs):
    facts, orders, expected = tables
    wh = Warehouse(spark, fresh_warehouse_root(spark, "waiting"))
    for run in runs:
        got = loaded(load_known_facts(wh, "facts", facts, orders, day(run)))
        reached = wh.cursor_ts("facts").date()
        assert got == {key: row for key, row in expected.items() if row[1] <= reached}
        waiting = {(r.order_key, r.item) for r in wh.read_snapshot("waiting_facts", facts.schema).collect()}
        come = {(r.order_key, r.item) for r in facts.where(facts.first_run <= reached).collect()}
        assert waiting == come - set(got)


def test_a_run_stopped_before_its_cursor_leaves_nothing_behind(spark, tables):
    facts, orders, expected = tables
    root = fresh_warehouse_root(spark, "waiting_stopped")

    class Stopping(Warehouse):
        def write_cursors(self, cursors):
            raise KeyboardInterrupt

    load_known_facts(Warehouse(spark, root), "facts", facts, orders, day(3))
    with pytest.raises(KeyboardInterrupt):
        load_known_facts(Stopping(spark, root), "facts", facts, orders, day(9))
    assert loaded(load_known_facts(Warehouse(spark, root), "facts", facts, orders, day(9))) == expected
