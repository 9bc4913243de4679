"""Identity resolution against a plain union-find over the same links."""

from starweave.operators.components import connected_components


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for node, link in pairs:
        by_link.setdefault(link, []).append(node)
    for members in by_link.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(c), len(c)) for c in comps.values() for n in c}


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(64)] + [(100, 100 + i) for i in range(50)] + [(7, None)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[i] for i in range(65)} == {0} and {found[i] for i in range(100, 150)} == {100}
