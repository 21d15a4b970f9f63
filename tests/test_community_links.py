"""Links and air paths of communities: whole counts, and the same from either end."""

from __future__ import annotations

from regiograph.operators import communities as C
from regiograph.operators import peers as P
from regiograph.plans.network import Network


def test_flows_and_inner_paths_cover_all_links(spark, data_root):
    net = Network(spark, f"{data_root}/sf0.001", "community-test")
    links = [tuple(r) for r in net.links.select("fips_a", "fips_b", "passengers").collect()]
    # Any assignment will do here: states by the first two digits of the code.
    states = net.counties.selectExpr("county_fips AS fips", "substring(county_fips, 1, 2) AS community")

    flows = C.community_flows(net.links, states).collect()
    wanted = {}
    for a, b, passengers in links:
        pair = tuple(sorted((a[:2], b[:2])))
        if pair[0] != pair[1]:
            count, total = wanted.get(pair, (0, 0.0))
            wanted[pair] = count + 1, total + passengers
    assert {(f.community_a, f.community_b): f.links for f in flows} == {k: n for k, (n, _) in wanted.items()}
    assert all(abs(f.passengers - wanted[f.community_a, f.community_b][1]) < 1e-6 * f.passengers + 1e-6 for f in flows)

    paths = P.community_air_paths(net.proximity, net.averaged, states).collect()
    apart = {(p.fips, p.a1, p.a2, p.target, p.passengers) for p in paths if p.fips != p.target}
    assert apart == {(t, a2, a1, f, n) for f, a1, a2, t, n in apart}
    assert len({(p.fips, p.a1, p.a2, p.target) for p in paths}) == len(paths)
    assert {(f, t) for f, _, _, t, _ in apart if f < t} == {(a, b) for a, b, _ in links if a[:2] == b[:2]}
