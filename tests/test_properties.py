"""Properties of the key numbering and the history replay over generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricefold import schemas
from pricefold.operators import keys, scd2

UTC = dt.timezone.utc
RUN = dt.datetime(2024, 2, 1, tzinfo=UTC)

names = st.lists(st.one_of(st.none(), st.text(min_size=0, max_size=6)), min_size=0, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=names, existing=st.lists(st.text(min_size=1, max_size=6), unique=True, max_size=8),
       partitions=st.integers(min_value=1, max_value=7))
def test_new_members_get_dense_keys_in_code_point_order(spark, batch, existing, partitions):
    start = [(n, i * 3 + 1, RUN, RUN) for i, n in enumerate(existing)]
    dim = spark.createDataFrame(start, schemas.dimension_schema("n", "k"))
    new_rows = spark.createDataFrame([(n,) for n in batch], "n string")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = {r.n: r.k for r in keys.grow_dimension(dim, new_rows, "n", "k", RUN).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    old = {n: i * 3 + 1 for i, n in enumerate(existing)}
    fresh = sorted({n for n in batch if n is not None} - set(old), key=lambda s: s.encode("utf-8"))
    top = max(old.values(), default=0)
    assert got == {**old, **{n: top + i + 1 for i, n in enumerate(fresh)}}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["p", "q", "r"]), st.sampled_from(["A", "B", None]),
                          st.integers(min_value=0, max_value=4)), min_size=1, max_size=25))
def test_replayed_history_has_one_open_version_and_no_overlap(spark, events):
    rows = [(p, g, dt.date(2023, 1, 1), i, f"f{d}", dt.datetime(2023, 1, 2 + d, tzinfo=UTC))
            for i, (p, g, d) in enumerate(events)]
    df = spark.createDataFrame(rows, "product_name string, productgroup_name string, date_of_pricing date, "
                                     "row_id bigint, file string, ts timestamp")
    versions = scd2.replay_history(df, "file", "ts").collect()
    assert sorted(v.product_id for v in versions) == list(range(1, len(versions) + 1))
    for product in {p for p, _, _ in events}:
        mine = sorted((v for v in versions if v.product_name == product), key=lambda v: v.start_date)
        assert sum(v.end_date is None for v in mine) == 1
        for a, b in zip(mine, mine[1:]):
            assert a.end_date == b.start_date
            assert a.productgroup_name != b.productgroup_name
