"""Route walk: the stored network against a walk in plain Python, and a small network of odd routes."""

from stationmaster import jobs
from stationmaster.operators import hierarchy
from stationmaster.sources.tables import read_table


def test_stored_network(spark, data_root):
    children, expected = {}, {}
    for r in read_table(spark, data_root, "routes").collect():
        children.setdefault(r.parent_route_id, []).append(r)
    queue = [(r, r.route_name, 0) for r in children[None]]
    for r, path, depth in queue:
        expected[r.route_id] = (path, depth, "  " * depth)
        for c in children.get(r.route_id, []):
            queue.append((c, None if path is None or c.route_name is None else f"{path} > {c.route_name}", depth + 1))
    assert max(depth for _, depth, _ in expected.values()) > 20
    tree = jobs.route_tree(spark, data_root).collect()
    assert {r.route_id: (r.route_path, r.depth, r.indentation) for r in tree} == expected and len(tree) == len(expected)
    paths = [r.route_path for r in tree]
    assert paths == sorted(paths, key=lambda p: (p is not None, (p or "").encode()))
    levels = jobs.route_levels(spark, data_root).collect()
    assert {r.route_id: r.level for r in levels} == {k: depth for k, (_, depth, _) in expected.items()} and len(levels) == len(expected)


def test_small_tree_with_dangling_cycle_and_null_name(spark):
    # Made-up routes for the test: a dangling parent, a two-node cycle and a NULL name.
    rows = [
        (1, "Network", None, 1),
        (2, "North", 1, 2),
        (3, None, 1, 2),
        (4, "Leaf", 3, 3),
        (5, "Orphan", 99, None),
        (6, "CycleA", 7, None),
        (7, "CycleB", 6, None),
        (8, "Deep", 2, None),
    ]
    df = spark.createDataFrame(rows, "route_id long, route_name string, parent_route_id long, route_level int")
    out = {r.route_id: r for r in hierarchy.route_tree(df).collect()}
    assert set(out) == {1, 2, 3, 4, 8}
    assert out[8].route_path == "Network > North > Deep" and out[8].depth == 2
    assert out[8].indentation == "    "
    assert out[3].route_path is None and out[4].route_path is None and out[4].depth == 2
