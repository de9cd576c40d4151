"""Menus merged in any order and any batches have the history that all versions give at once."""

import json
import random

import pytest

from larder import schemas
from larder.config import fresh_warehouse_root
from larder.plans import reports, shred
from larder.sources.store import Warehouse
from larder.streaming import menu_history as history
from tests.golden import ts


def made_up_versions(seed):
    """Restaurants with few items and prices, so that items come back, with repeated times, empty menus and broken rows."""
    chosen = random.Random(seed)
    rows = []
    for n in range(60):
        restaurant, day = chosen.choice("abc"), chosen.randrange(1, 15)
        items = [{"_id": p, "name": chosen.choice(["Soup", None]), "price": chosen.choice([1, 2])} for p in "xyzx" if chosen.random() < 0.5]
        menu = chosen.choice([items, items, items, [], None])
        payload = json.dumps({"_id": restaurant, "name": "R", "update_ts": f"2024-04-{day:02d} 00:00:00", "menu": menu})
        rows.append((n, restaurant, payload, ts(f"2024-05-{chosen.randrange(1, 4):02d} 00:00:00")))
    return [*rows, (98, "a", '{"_id": "a", "menu": [', ts("2024-05-01 00:00:00")), (99, "a", '{"_id": "a", "menu": [{"_id": "x"}]}', ts("2024-05-01 00:00:00"))]


def collected(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_batches_gives_the_whole_history(spark, seed):
    rows = made_up_versions(seed)
    random.Random(seed).shuffle(rows)
    wh = Warehouse(spark, fresh_warehouse_root(spark, "menus"))
    for end in (3, 20, 21, len(rows)):  # each batch sends earlier rows again
        history.merge_menus(wh, spark.createDataFrame(rows[max(0, end - 50) : end], schemas.ENVELOPE), parts=2)
        whole = reports.product_price_history(shred.restaurants(spark.createDataFrame(rows[:end], schemas.ENVELOPE)))
        assert collected(history.menu_history(wh)) == collected(whole)


def test_a_batch_stopped_between_its_tables_is_merged_again(spark):
    rows = made_up_versions(3)

    class Stopping(Warehouse):
        def overwrite_partitions(self, table, df, partition_cols):
            if table == history.TIMES:
                raise KeyboardInterrupt
            super().overwrite_partitions(table, df, partition_cols)

    root = fresh_warehouse_root(spark, "menus_stopped")
    first, second = (spark.createDataFrame(part, schemas.ENVELOPE) for part in (rows[::2], rows[1::2]))
    history.merge_menus(Warehouse(spark, root), first)
    with pytest.raises(KeyboardInterrupt):
        history.merge_menus(Stopping(spark, root), second)
    wh = Warehouse(spark, root)
    history.merge_menus(wh, second)
    assert collected(history.menu_history(wh)) == collected(reports.product_price_history(shred.restaurants(first.union(second))))


def test_a_menu_replaced_by_an_empty_one_leaves_no_items(spark):
    wh = Warehouse(spark, fresh_warehouse_root(spark, "menus_emptied"))
    for n, menu in enumerate([[{"_id": "x", "name": "Soup", "price": 1}], []]):
        payload = json.dumps({"_id": "a", "update_ts": "2024-04-01 00:00:00", "menu": menu})
        history.merge_menus(wh, spark.createDataFrame([(n, "a", payload, ts("2024-04-02 00:00:00"))], schemas.ENVELOPE))
        assert history.menu_history(wh).count() == 1 - n
