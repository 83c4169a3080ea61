"""Comparisons between samples, worked out directly. Samples, genotypes and reads are made up for the tests."""

from __future__ import annotations

import math
import random
from itertools import combinations
from statistics import median

import pytest
from exomelake.operators import copy_number as cn
from exomelake.operators.kinship import related_pairs
from exomelake.sources import writers
from helpers import vcf_lines

ALLELE = "chrom string, pos long, ref string, alt string"


def kinship(a, b):
    """By the definition, from each sample's copies by allele."""
    alleles = a.keys() | b.keys()
    both = sum(a.get(x, 0) == b.get(x, 0) == 1 for x in alleles)
    apart = sum({a.get(x, 0), b.get(x, 0)} == {0, 2} for x in alleles)
    het = sum(n == 1 for n in [*a.values(), *b.values()])
    return (both - 2 * apart) / het if het else None


@pytest.mark.parametrize(("block", "alleles"), [(4, 10), (100, 1000)])
def test_kinship_of_all_pairs(spark, block, alleles):
    rng = random.Random(2)
    common = [{p: rng.choice([0, 1, 1, 2]) for p in range(60)} for _ in range(3)]
    samples = {f"BO16{rng.randint(0, 5):03d}{i:02d}": {p: n if rng.random() < 0.7 else rng.choice([0, 1, 2]) for p, n in rng.choice(common).items()} for i in range(20)}
    first = next(iter(samples))
    samples["BO1699901"] = dict(samples[first])  # one person under two IDs
    samples["BO1699902"], samples["BO1699903"] = {}, {3: 2}
    rows = [(s, "1", p, "A", "G", n) for s, own in samples.items() for p, n in own.items() if n]
    genotypes = spark.createDataFrame(rows, f"sample_id string, {ALLELE}, copies int")
    found = {(r.sample_a, r.sample_b): (r.same_family, r.kinship, r.relation) for r in related_pairs(genotypes, spark.createDataFrame([(s,) for s in samples], "sample_id string"), block, alleles).collect()}
    expected = {}
    for a, b in combinations(sorted(samples), 2):
        k = kinship(*({p: n for p, n in samples[s].items() if n} for s in (a, b)))
        relation = "none" if k is None or k < 0.0884 else "second" if k < 0.177 else "first" if k < 0.354 else "same"
        if a[2:7] == b[2:7] or relation != "none":
            expected[a, b] = (a[2:7] == b[2:7], k, relation)
    assert found == expected
    assert found[first, "BO1699901"][1:] == (0.5, "same") and found["BO1699902", "BO1699903"] == (True, None, "none")


def test_no_genotypes_leave_families_without_kinship(spark):
    samples = spark.createDataFrame([("BO1600701",), ("BO1600702",), ("BO1600801",)], "sample_id string")
    rows = related_pairs(spark.createDataFrame([], f"sample_id string, {ALLELE}, copies int"), samples).collect()
    assert [tuple(r) for r in rows] == [("BO1600701", "BO1600702", True, None, "none")]


def test_copy_numbers_against_the_cohorts_median(spark):
    rng = random.Random(3)
    regions = [("1", i * 100, i * 100 + 50) for i in range(12)] + [("2", i * 100, i * 100 + 50) for i in range(5)]
    depths = {s: {r: rng.randint(90, 110) * (s + 1) for r in regions} for s in range(6)}
    for r in regions[2:6]:
        depths[0][r] //= 2
    for r in regions[10:14]:  # two regions on each of two chromosomes: too few for a run
        depths[1][r] *= 2
    for r in regions[14:]:
        depths[2][r] *= 2
    for s in range(4):
        depths[s][regions[8]] = 0  # not covered in most samples: no part of any run
    depths[6] = dict.fromkeys(regions, 0)
    rows = [(f"s{s}", *r, d) for s, own in depths.items() for r, d in own.items()]
    found = cn.altered_runs(cn.depth_ratios(spark.createDataFrame(rows, "sample_id string, chrom string, start long, stop long, depth_sum long"))).collect()
    share = {s: {r: d / sum(own.values()) for r, d in own.items()} for s, own in depths.items() if s < 6}
    expected = {r: median(own[r] for own in share.values()) for r in regions}
    mean = lambda s, some: sum(share[s][r] / expected[r] for r in some) / len(some)
    got = {(r.sample_id, r.chrom, r.start, r.stop, r.state, r.regions): r.mean_ratio for r in found}
    want = {("s0", "1", 200, 550, "deletion", 4): mean(0, regions[2:6]), ("s2", "2", 200, 450, "duplication", 3): mean(2, regions[14:])}
    assert got == pytest.approx(want)


def test_genotype_text_is_made_a_few_alleles_at_a_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(writers, "GENOTYPE_BYTES", 24)
    carriers = [(1, "1", p, "A", "G", [f"S{p % 3}", "S3"], [1, p]) for p in range(1, 8)]
    alleles = spark.createDataFrame(carriers, "contig int, chrom string, pos long, ref string, alt string, samples array<string>, copies array<int>")
    samples = spark.createDataFrame([(f"S{i}",) for i in range(4)], "sample_id string")
    writers.write_cohort_vcf(alleles.coalesce(1), samples, f"{tmp_path}/cohort.vcf")
    cells = [line.split("\t")[9:] for line in (tmp_path / "cohort.vcf").read_text().splitlines()[3:]]
    assert cells == [["0/1" if i == p % 3 else "0/0" for i in range(3)] + ["0/1" if p == 1 else "1/1"] for p in range(1, 8)]
