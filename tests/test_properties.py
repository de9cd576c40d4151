"""Generated inputs against brute-force Python: per-key selection and keyed upsert."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from larder.operators.dedupe import earliest_per_key, latest_per_key
from larder.operators.merge import merge_insert_absent, merge_upsert

keys = st.sampled_from(["a", "b", "c", "d"])
values = st.one_of(st.none(), st.text(alphabet="xyzé ", max_size=3))
rows = st.lists(st.tuples(keys, st.integers(0, 3), st.integers(0, 10**6), values), max_size=25, unique_by=lambda r: r[2])
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(data=rows)
def test_latest_and_earliest_match_brute_force(spark, data):
    df = spark.createDataFrame(data, "k string, t int, id long, v string")
    want_latest = {k: max((r for r in data if r[0] == k), key=lambda r: (r[1], r[2]))[3] for k in {r[0] for r in data}}
    want_first = {k: min((r for r in data if r[0] == k), key=lambda r: (r[1], r[2]))[3] for k in {r[0] for r in data}}
    assert {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["t", "id"], ["v"]).collect()} == want_latest
    assert {r["k"]: r["v"] for r in earliest_per_key(df, ["k"], ["t", "id"], ["v"]).collect()} == want_first


@SLOW
@given(
    stored=st.dictionaries(keys, st.tuples(values, values), max_size=4),
    delta=st.dictionaries(keys, st.tuples(values, values), max_size=4),
)
def test_upsert_and_insert_absent_match_brute_force(spark, stored, delta):
    schema = "k string, name string, keep string"
    target = spark.createDataFrame([(k, a, b) for k, (a, b) in stored.items()], schema)
    batch = spark.createDataFrame([(k, a, b) for k, (a, b) in delta.items()], schema)
    upserted = {r["k"]: (r["name"], r["keep"]) for r in merge_upsert(target, batch, ["k"], ["name"]).collect()}
    expected = dict(stored)
    for k, (a, b) in delta.items():
        expected[k] = (a, stored[k][1]) if k in stored else (a, b)
    assert upserted == expected
    table, inserted = merge_insert_absent(target, batch, ["k"])
    assert {r["k"] for r in inserted.collect()} == set(delta) - set(stored)
    assert {r["k"]: (r["name"], r["keep"]) for r in table.collect()} == {**{k: v for k, v in delta.items()}, **stored}
