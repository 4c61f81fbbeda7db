"""Connected components against known shapes: long chains, hubs, repeats and loops."""

from honeytrail.operators.graph import bipartite_components, connected_components


def _labels(df):
    return {r.node: r.component for r in df.collect()}


def test_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1000), (2000, 2000), (None, 5)]
    got = _labels(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")))
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000, 2000: 2000}


def test_no_links(spark):
    assert _labels(connected_components(spark.createDataFrame([], "a bigint, b bigint"))) == {}


def test_addresses_that_share_items(spark):
    cached = spark.sparkContext._jsc.getPersistentRDDs().keySet()
    links = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", "z"), ("d", "z")] + [(f"n{i:03}", "hub") for i in range(50)]
    got = _labels(bipartite_components(spark.createDataFrame(links, "node string, item string")))
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d"} | {f"n{i:03}": "n000" for i in range(50)}
    assert spark.sparkContext._jsc.getPersistentRDDs().keySet() == cached
