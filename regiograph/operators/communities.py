"""Louvain community detection and community statistics, as DataFrame rounds.

Blondel et al., "Fast unfolding of communities in large networks" (2008):
vertices repeatedly move to the neighbouring community with the best
modularity gain; when no move helps, each community becomes one vertex and
the process repeats on the contracted graph.

Distributed form (after Lu, Halappanavar and Kalyanaraman, 2015): in a round
every vertex picks its best move from the same snapshot, computed with joins
and aggregates.  Simultaneous moves can interact, so a candidate first yields
to an adjacent, stronger candidate that leaves the community it would join
(or joins the one it would leave); between the remaining movers shared edges
can only help.  A move is then kept only if its gain beats the cost of the
stronger moves into its target and out of its source (each pair costs
k_i * k_j, charged to the weaker move).  The strongest move is always kept
and the kept set provably raises modularity, so no round can lower it.
Gains are exact integers (scaled by (2m)^2), so decisions never depend on
summation order and the same input gives the same output.  Each round's
tables are written to the shared folder and read back, so lineage stays
short and a lost executor costs at most one round.

Only scalars (counts, modularity numerators) reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiograph.operators.ordering import prefix_sums
from regiograph.session import Stager

BIG = "decimal(38,0)"


def _big(c):
    return (F.col(c) if isinstance(c, str) else c).cast(BIG)


def project_graph(vertices: DataFrame, edges: DataFrame, id_col: str = "fips") -> tuple[DataFrame, DataFrame]:
    """The undirected, unweighted graph Louvain runs on: every vertex (isolated
    ones included) and each distinct pair as (src, dst, w) in both directions."""
    ids = vertices.select(F.col(id_col).alias("v")).distinct()
    e = (_symmetric(edges).join(ids.withColumnRenamed("v", "src"), "src", "left_semi")
         .join(ids.withColumnRenamed("v", "dst"), "dst", "left_semi"))
    return ids, e


def _symmetric(edges: DataFrame) -> DataFrame:
    """(src, dst, w) in both directions, one unit per distinct unordered pair."""
    pairs = (edges.where(F.col("src") != F.col("dst"))
             .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .distinct())
    return (pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst")))
            .withColumn("w", F.lit(1).cast("long")))


def _with_totals(assign: DataFrame) -> DataFrame:
    """(v, c, k) plus tot = total degree of the vertex's community."""
    tot = assign.groupBy("c").agg(F.sum("k").alias("tot"))
    return assign.select("v", "c", "k").join(tot, "c").select("v", "c", "k", "tot")


def _best_moves(links: DataFrame, assign: DataFrame, total: int) -> DataFrame:
    """Per vertex, its best positive move (v, a, b, k, gain); ties go to the
    smaller label.  gain is the exact modularity change times total^2 / 2 if
    the vertex moved alone:

        total * (k_vb - k_va) - k * (tot_b - tot_a + k)

    The terms of the current community a are the same for every target, so
    the best target maximizes total * k_vb - k * tot_b, and one aggregate per
    vertex finds it together with k_va."""
    neighbours = assign.select(F.col("v").alias("dst"), F.col("c").alias("b"), F.col("tot").alias("tot_b"))
    to_comm = (links.join(neighbours, "dst")
               .groupBy(F.col("src").alias("v"), "b", "tot_b").agg(F.sum("w").alias("k_vb")))
    x = to_comm.join(assign.select("v", F.col("c").alias("a"), "k", F.col("tot").alias("tot_a")), "v")
    score = F.lit(total).cast(BIG) * _big("k_vb") - _big("k") * _big("tot_b")
    per_vertex = (x.groupBy("v", "a", "k", "tot_a")
                  .agg(F.min(F.when(F.col("b") != F.col("a"),
                                    F.struct((-score).alias("ns"), F.col("b")))).alias("m"),
                       F.sum(F.when(F.col("b") == F.col("a"), F.col("k_vb"))).alias("k_va")))
    gain = (-F.col("m.ns") - F.lit(total).cast(BIG) * _big(F.coalesce("k_va", F.lit(0)))
            + _big("k") * _big("tot_a") - _big("k") * _big("k"))
    return (per_vertex.where(F.col("m").isNotNull())
            .select("v", "a", F.col("m.b").alias("b"), "k", gain.alias("gain"))
            .where(F.col("gain") > 0))


def _conflict_free(links: DataFrame, cands: DataFrame) -> DataFrame:
    """Drop a candidate when an adjacent candidate of higher priority (gain,
    then smaller id) is leaving the community it would join, or joining the
    community it would leave.  Other simultaneous moves of neighbours can only
    add inner edges beyond what their separate gains count."""
    mine = cands.select(F.col("v").alias("src"), F.col("a").alias("a1"), F.col("b").alias("b1"),
                        F.col("gain").alias("g1"))
    theirs = cands.select(F.col("v").alias("dst"), F.col("a").alias("a2"), F.col("b").alias("b2"),
                          F.col("gain").alias("g2"))
    stronger = (F.col("g2") > F.col("g1")) | ((F.col("g2") == F.col("g1")) & (F.col("dst") < F.col("src")))
    clash = (F.col("b1") == F.col("a2")) | (F.col("b2") == F.col("a1"))
    losers = (links.select("src", "dst").join(mine, "src").join(theirs, "dst")
              .where(stronger & clash)
              .select(F.col("src").alias("v")).distinct())
    return cands.join(losers, "v", "left_anti")


def _safe_moves(cands: DataFrame, stage: Stager) -> DataFrame:
    """Conflict-free candidates whose combined move provably raises modularity.

    Two moves into the same community, or out of the same one, cost k_i * k_j
    beyond their separate gains.  Candidates are ordered by strength (gain,
    then smaller id); each pays k_i times the degree of the stronger
    candidates with its target plus those with its source (dropped ones
    included, which only overcharges).  Every kept move then adds at least its
    reduced gain, and the strongest candidate pays nothing, so a round with
    candidates always moves and always helps.  The running degrees are
    segmented scans, so a community that attracts or loses a huge number of
    candidates still spreads over many tasks."""
    stronger = [F.desc("gain"), F.asc("v")]
    charged = prefix_sums(cands, "k", stronger, ["b"], "_in", stage)
    charged = prefix_sums(charged, "k", stronger, ["a"], "_out", stage)
    penalty = _big("k") * (_big("_in") + _big("_out"))
    return charged.where(F.col("gain") - penalty > 0).select(*cands.columns)


def _apply(assign: DataFrame, moves: DataFrame) -> DataFrame:
    moved = (assign.join(moves.select("v", "b"), "v", "left")
             .select("v", F.coalesce("b", "c").alias("c"), "k"))
    return _with_totals(moved)


def _local_moves(e: DataFrame, deg: DataFrame, total: int,
                 stage: Stager) -> tuple[DataFrame, bool]:
    """Rounds of simultaneous moves until no vertex gains.

    Each round keeps the conflict-free moves whose gain beats the cost of the
    stronger moves into their target and out of their source.  The kept set
    raises modularity by at least the sum of the reduced gains and is never
    empty while a candidate exists, so every round strictly raises it."""
    links = e.where(F.col("src") != F.col("dst"))
    assign = stage(_with_totals(deg.select("v", F.col("v").alias("c"), "k")), "assign")
    moved = False
    while True:
        cands = stage(_best_moves(links, assign, total), "candidates")
        if cands.isEmpty():
            break
        assign = stage(_apply(assign, _safe_moves(_conflict_free(links, cands), stage)), "assign")
        moved = True
    return assign, moved


def louvain(vertices: DataFrame, edges: DataFrame, id_col: str = "fips") -> DataFrame:
    """Assign every vertex a community: (id_col, community = smallest member id).

    ``edges`` has columns src and dst; the graph is undirected and unweighted
    (parallel edges count once, self-loops are ignored).  Isolated vertices
    stay alone; vertices of different components never share a community."""
    stage = Stager(vertices.sparkSession, "louvain")
    projected_ids, projected_edges = project_graph(vertices, edges, id_col)
    ids = stage(projected_ids, "vertices")
    member = ids.select(F.col("v").alias("orig"), "v")
    e = stage(projected_edges, "edges")
    total = e.agg(F.sum("w")).first()[0] or 0
    level_ids = ids
    if total > 0:
        while True:  # each level raises modularity, so this ends
            deg = (level_ids.join(e.groupBy(F.col("src").alias("v")).agg(F.sum("w").alias("k")), "v", "left")
                   .select("v", F.coalesce("k", F.lit(0)).cast("long").alias("k")))
            assign, moved = _local_moves(e, deg, total, stage)
            if not moved:
                break
            comm = assign.select("v", "c")
            member = stage(member.join(comm, "v").select("orig", F.col("c").alias("v")), "members")
            a1 = comm.select(F.col("v").alias("src"), F.col("c").alias("cs"))
            a2 = comm.select(F.col("v").alias("dst"), F.col("c").alias("cd"))
            e = stage(e.join(a1, "src").join(a2, "dst")
                      .groupBy(F.col("cs").alias("src"), F.col("cd").alias("dst"))
                      .agg(F.sum("w").alias("w")), "edges")
            level_ids = comm.select(F.col("c").alias("v")).distinct()
    labels = member.groupBy("v").agg(F.min("orig").alias("community"))
    return member.join(labels, "v").select(F.col("orig").alias(id_col), "community")


def community_stats(counties: DataFrame, links: DataFrame, assignment: DataFrame) -> DataFrame:
    """One row: vertices, edges m, communities and the modularity
    sum_c (L_c/m - (D_c/2m)^2); NULL when m = 0."""
    m = links.select(F.count(F.lit(1)).cast("double")).scalar()
    comm = assignment.select("fips", "community")
    ends = (links.select(F.col("fips_a").alias("fips")).unionByName(links.select(F.col("fips_b").alias("fips")))
            .join(comm, "fips").groupBy("community").agg(F.count(F.lit(1)).alias("d")))
    ca = comm.select(F.col("fips").alias("fips_a"), F.col("community").alias("ca"))
    cb = comm.select(F.col("fips").alias("fips_b"), F.col("community").alias("cb"))
    inner = (links.join(ca, "fips_a").join(cb, "fips_b").where(F.col("ca") == F.col("cb"))
             .groupBy(F.col("ca").alias("community")).agg(F.count(F.lit(1)).alias("l")))
    terms = (ends.join(inner, "community", "left")
             .select((F.coalesce("l", F.lit(0)) / m - F.pow(F.col("d") / (2.0 * m), 2)).alias("t")))
    modularity = terms.select(F.coalesce(F.sum("t"), F.lit(0.0))).scalar()
    counts = comm.agg(F.countDistinct("community").alias("communities"))
    return counts.select(
        counties.select(F.count(F.lit(1))).scalar().cast("bigint").alias("vertices"),
        links.select(F.count(F.lit(1))).scalar().cast("bigint").alias("edges"),
        F.col("communities").cast("bigint").alias("communities"),
        F.when(m > 0, modularity).cast("double").alias("modularity"))


def community_sizes(assignment: DataFrame) -> DataFrame:
    """Counties per community label."""
    return (assignment.groupBy("community")
            .agg(F.count(F.lit(1)).cast("bigint").alias("counties")))


def community_profiles(counties: DataFrame, scored: DataFrame, assignment: DataFrame) -> DataFrame:
    """Per community: members, residents, distinct states, inner and scored links."""
    members = (assignment.join(counties.select(F.col("county_fips").alias("fips"), "population",
                                               "state_name"), "fips", "left")
               .groupBy("community")
               .agg(F.count(F.lit(1)).alias("counties"),
                    F.coalesce(F.sum("population"), F.lit(0)).alias("population"),
                    F.countDistinct("state_name").alias("states")))
    ca = assignment.select(F.col("fips").alias("fips_a"), F.col("community").alias("ca"))
    cb = assignment.select(F.col("fips").alias("fips_b"), F.col("community").alias("cb"))
    inner = (scored.join(ca, "fips_a").join(cb, "fips_b").where(F.col("ca") == F.col("cb"))
             .groupBy(F.col("ca").alias("community"))
             .agg(F.count(F.lit(1)).alias("inner_links"), F.count("sos").alias("scored_links")))
    return (members.join(inner, "community", "left")
            .select("community", F.col("counties").cast("bigint"), F.col("population").cast("bigint"),
                    F.col("states").cast("bigint"),
                    F.coalesce("inner_links", F.lit(0)).cast("bigint").alias("inner_links"),
                    F.coalesce("scored_links", F.lit(0)).cast("bigint").alias("scored_links")))


def community_flows(links: DataFrame, assignment: DataFrame) -> DataFrame:
    """Links and link passengers between each pair of different communities."""
    a, b = (assignment.select(F.col("fips").alias(f"fips_{s}"), F.col("community").alias(s)) for s in "ab")
    return (links.join(a, "fips_a").join(b, "fips_b").where("a <> b")
            .groupBy(F.least("a", "b").alias("community_a"), F.greatest("a", "b").alias("community_b"))
            .agg(F.count(F.lit(1)).alias("links"), F.sum("passengers").cast("double").alias("passengers")))
