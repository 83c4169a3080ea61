"""Depth runs, region sums and target summaries against brute force.

Sample IDs, paths, reads, digests and records here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

from exomelake.operators import coverage as cov
from tests.helpers import rows

LAW_BLOCKS = [(0, 5), (2, 7), (4, 6), (8, 10)]


def _blocks(spark, blocks, sample="S1", chrom="1"):
    data = [(sample, chrom, s, e) for s, e in blocks]
    return spark.createDataFrame(data, "sample_id string, chrom string, start bigint, stop bigint")


def _brute_runs(blocks):
    depth = Counter()
    for s, e in blocks:
        for p in range(s, e):
            depth[p] += 1
    runs, cur = [], None
    for p in range(0, max(e for _, e in blocks) + 1):
        d = depth.get(p, 0)
        if cur and cur[2] == d and cur[1] == p:
            cur[1] = p + 1
        else:
            if cur and cur[2] > 0:
                runs.append(tuple(cur))
            cur = [p, p + 1, d]
    if cur and cur[2] > 0:
        runs.append(tuple(cur))
    return sorted(runs)


def test_base_depth_law(spark):
    got = rows(cov.depth_runs(_blocks(spark, LAW_BLOCKS)), "start", "stop", "depth")
    assert got == [(0, 2, 1), (2, 4, 2), (4, 5, 3), (5, 6, 2), (6, 7, 1), (8, 10, 1)]


def test_depth_runs_match_brute_force_across_tiles(spark):
    rnd = random.Random(7)
    blocks = []
    for _ in range(120):
        s = rnd.randrange(0, 400)
        blocks.append((s, s + rnd.randrange(1, 60)))
    blocks += [(0, 400), (0, 400)]
    for tile in (3, 7, 50, 1000):
        got = rows(cov.depth_runs(_blocks(spark, blocks), tile_size=tile), "start", "stop", "depth")
        assert got == _brute_runs(blocks), tile


def _regions(spark, regs, panel="p"):
    data = [(panel, i + 1, "1", s, e, None) for i, (s, e) in enumerate(regs)]
    return spark.createDataFrame(
        data, "panel string, region_id bigint, chrom string, start bigint, stop bigint, name string"
    )


def test_region_sums_law(spark):
    runs = cov.depth_runs(_blocks(spark, LAW_BLOCKS))
    samples = spark.createDataFrame([("S1",), ("S2",)], "sample_id string")
    out = cov.region_sums(runs, _regions(spark, [(0, 6), (4, 12), (3, 3)]), samples)
    got = rows(out, "sample_id", "region_id", "depth_sum")
    assert got == [("S1", 1, 11), ("S1", 2, 8), ("S1", 3, 0), ("S2", 1, 0), ("S2", 2, 0), ("S2", 3, 0)]
    empty = [r for r in out.collect() if r["region_id"] == 3]
    assert all(r["mean_depth"] is None for r in empty)


def test_panel_merge_laws(spark):
    merged = cov.merge_regions(_regions(spark, [(0, 6), (4, 12), (20, 25), (25, 28), (30, 30)]))
    assert rows(merged, "start", "stop", "regions") == [(0, 12, 2), (20, 28, 2)]


def test_summary_and_curve_law(spark):
    runs = cov.depth_runs(_blocks(spark, LAW_BLOCKS))
    samples = spark.createDataFrame([("S1",)], "sample_id string")
    targets = cov.merge_regions(_regions(spark, [(0, 6), (4, 12)], panel="ccds"))
    summ = {r["panel"]: r for r in cov.target_summary(runs, targets, samples).collect()}
    assert summ["ccds"]["target_bases"] == 12
    assert abs(summ["ccds"]["mean_depth"] - 14 / 12) < 1e-12
    assert abs(summ["ccds"]["pct_ge_1"] - 75.0) < 1e-9
    assert "ensembl" not in summ
    hist = cov.depth_histogram(runs, targets, samples).filter("panel = 'ccds'")
    curve = cov.coverage_curve(hist)
    got = rows(curve, "depth", "bases", "bases_at_least")
    assert got == [(0, 3, 12), (1, 5, 9), (2, 3, 4), (3, 1, 1)]
    q = cov.depth_quantiles(hist).collect()[0]
    assert (q["p50"], q["p90"]) == (1, 2)


def test_uniformity_law(spark):
    runs = cov.depth_runs(_blocks(spark, LAW_BLOCKS))
    samples = spark.createDataFrame([("S1",)], "sample_id string")
    targets = cov.merge_regions(_regions(spark, [(0, 6), (4, 12)], panel="ccds"))
    hist = cov.depth_histogram(runs, targets, samples).filter("panel = 'ccds'")
    u = cov.depth_uniformity(hist).collect()[0]
    # Depths over the 12 target bases: three at 0, five at 1, three at 2, one at 3.
    assert u["target_bases"] == 12
    assert abs(u["mean_depth"] - 14 / 12) < 1e-12
    assert u["p20_depth"] == 0 and u["fold_80_penalty"] is None
    assert abs(u["pct_within_20pct_of_mean"] - 100 * 5 / 12) < 1e-9


def test_uniformity_matches_brute_force(spark):
    rng = random.Random(7)
    blocks = []
    for _ in range(300):
        s = rng.randrange(0, 400)
        blocks.append((s, s + rng.randrange(1, 60)))
    regions = [(s, s + rng.randrange(0, 80)) for s in (rng.randrange(0, 450) for _ in range(12))]
    runs = cov.depth_runs(_blocks(spark, blocks))
    samples = spark.createDataFrame([("S1",)], "sample_id string")
    targets = cov.merge_regions(_regions(spark, regions, panel="ccds"))
    hist = cov.depth_histogram(runs, targets, samples).filter("panel = 'ccds'")
    u = cov.depth_uniformity(hist).collect()[0]
    depth = Counter()
    for s, e in blocks:
        for p in range(s, e):
            depth[p] += 1
    bases = sorted({p for s, e in regions for p in range(s, e)})
    ds = sorted(depth.get(p, 0) for p in bases)
    mean = sum(ds) / len(ds)
    p20 = ds[max(-(-2 * len(ds) // 10), 1) - 1]
    assert u["target_bases"] == len(ds)
    assert abs(u["mean_depth"] - mean) < 1e-9
    assert u["p20_depth"] == p20
    assert (u["fold_80_penalty"] is None) if p20 == 0 else abs(u["fold_80_penalty"] - mean / p20) < 1e-9
    near = sum(1 for d in ds if 0.8 * mean <= d <= 1.2 * mean)
    assert abs(u["pct_within_20pct_of_mean"] - 100 * near / len(ds)) < 1e-9
