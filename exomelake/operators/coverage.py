"""Read depth and target coverage.

Depth is never computed by exploding reads to bases. Aligned blocks are cut at
fixed tile edges and turned into +1/-1 events; events are summed per position
(a partial aggregation) and a running sum per (sample, chrom, tile) gives the
depth. A tile holds at most ``tile_size`` distinct event positions however
deep the coverage, so a hot sample cannot overload a task. Runs split by tile
edges are joined back afterwards using only the runs that touch an edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exomelake.functions.cigar import aligned_blocks, cigar_elements
from exomelake.functions.columns import PANELS, norm_chrom, strip_cr
from exomelake.operators.intervals import overlap_pairs
from exomelake.sources.alignments import distinct_records

TILE = 100_000
THRESHOLDS = (1, 10, 20, 30)


def depth_records(alignments: DataFrame) -> DataFrame:
    """Distinct records that count towards depth: flag & 0x704 = 0, CIGAR set."""
    kept = alignments.filter(
        (F.col("flag").bitwiseAND(0x704) == 0) & F.col("cigar").isNotNull() & F.col("pos").isNotNull()
    )
    return distinct_records(kept, ["sample_id", "rname", "pos", "cigar"])


def blocks(records: DataFrame) -> DataFrame:
    """Aligned reference blocks (sample_id, chrom, start, stop) of the records."""
    recs = records.select("sample_id", norm_chrom("rname").alias("chrom"), "pos", cigar_elements("cigar").alias("cig"))
    b = recs.select("sample_id", "chrom", F.explode(aligned_blocks("cig", "pos")).alias("b"))
    return b.select("sample_id", "chrom", F.col("b.start").alias("start"), F.col("b.stop").alias("stop"))


def depth_runs(block_df: DataFrame, tile_size: int = TILE) -> DataFrame:
    """Maximal runs ``[start, stop)`` of equal depth above 0 per sample and chrom."""
    first = F.floor(F.col("start") / tile_size).cast("bigint")
    last = F.floor((F.col("stop") - 1) / tile_size).cast("bigint")
    tiled = block_df.filter(F.col("stop") > F.col("start")).withColumn(
        "tile", F.explode(F.sequence(first, last))
    )
    tiled = tiled.select(
        "sample_id",
        "chrom",
        "tile",
        F.greatest(F.col("start"), F.col("tile") * tile_size).alias("cs"),
        F.least(F.col("stop"), (F.col("tile") + 1) * tile_size).alias("ce"),
    )
    events = tiled.select(
        "sample_id", "chrom", "tile",
        F.explode(F.array(
            F.struct(F.col("cs").alias("p"), F.lit(1).alias("d")),
            F.struct(F.col("ce").alias("p"), F.lit(-1).alias("d")),
        )).alias("e"),
    ).select("sample_id", "chrom", "tile", F.col("e.p").alias("p"), F.col("e.d").alias("d"))
    deltas = events.groupBy("sample_id", "chrom", "tile", "p").agg(F.sum("d").alias("d")).filter(F.col("d") != 0)
    w = Window.partitionBy("sample_id", "chrom", "tile").orderBy("p")
    segs = (
        deltas.withColumn("depth", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("stop", F.lead("p").over(w))
        .filter((F.col("depth") > 0) & F.col("stop").isNotNull())
        .select("sample_id", "chrom", "tile", F.col("p").alias("start"), "stop", F.col("depth").cast("int").alias("depth"))
    )
    # Inside a tile adjacent segments always differ in depth (zero deltas were
    # dropped); only segments touching a tile edge can continue a run.
    edge = (F.col("start") == F.col("tile") * tile_size) | (F.col("stop") == (F.col("tile") + 1) * tile_size)
    inner = segs.filter(~edge).select("sample_id", "chrom", "start", "stop", "depth")
    edges = segs.filter(edge)
    we = Window.partitionBy("sample_id", "chrom").orderBy("start")
    chained = edges.withColumn(
        "new_run",
        F.when(
            (F.lag("stop").over(we) == F.col("start")) & (F.lag("depth").over(we) == F.col("depth")), 0
        ).otherwise(1),
    ).withColumn("run", F.sum("new_run").over(we.rowsBetween(Window.unboundedPreceding, 0)))
    merged = chained.groupBy("sample_id", "chrom", "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), F.first("depth").alias("depth")
    ).select("sample_id", "chrom", "start", "stop", "depth")
    return inner.unionByName(merged)


def parse_panels(bed_lines: DataFrame) -> DataFrame:
    """Typed target regions from BED text: panel, region_id, chrom, start, stop, name."""
    line = strip_cr("line")
    rows = bed_lines.select("panel", "line_no", line.alias("line")).filter(
        (F.col("line") != "")
        & ~F.col("line").startswith("track")
        & ~F.col("line").startswith("browser")
        & ~F.col("line").startswith("#")
    )
    f = F.split("line", "\t")
    num = r"^[+-]?[0-9]{1,18}$"
    rows = rows.select(
        "panel",
        F.col("line_no").alias("region_id"),
        norm_chrom(F.get(f, 0)).alias("chrom"),
        F.when(F.get(f, 1).rlike(num), F.get(f, 1).cast("bigint")).alias("start"),
        F.when(F.get(f, 2).rlike(num), F.get(f, 2).cast("bigint")).alias("stop"),
        F.get(f, 3).alias("name"),
    )
    return rows.filter(F.col("start").isNotNull() & F.col("stop").isNotNull() & (F.col("stop") >= F.col("start")))


def merge_regions(regions: DataFrame) -> DataFrame:
    """Per panel and chrom, the union of region bases as disjoint maximal runs.

    Overlapping and touching regions merge. Panels are reference data, so the
    window per (panel, chrom) is bounded by the panel size, not the cohort.
    """
    r = regions.filter(F.col("stop") > F.col("start"))
    w = Window.partitionBy("panel", "chrom").orderBy("start", "stop")
    prev_max = F.max("stop").over(w.rowsBetween(Window.unboundedPreceding, -1))
    runs = r.withColumn("new_run", F.when(prev_max >= F.col("start"), 0).otherwise(1)).withColumn(
        "run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return runs.groupBy("panel", "chrom", "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), F.count(F.lit(1)).cast("int").alias("regions")
    ).select("panel", "chrom", "start", "stop", "regions")


def runs_over_intervals(runs: DataFrame, intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Depth runs clipped to intervals: keys + sample_id + overlap length + depth."""
    r = runs.select(
        "sample_id", F.col("chrom").alias("r_chrom"), F.col("start").alias("r_start"),
        F.col("stop").alias("r_stop"), "depth",
    )
    i = intervals.select(*keys, F.col("chrom").alias("i_chrom"), F.col("start").alias("i_start"),
                         F.col("stop").alias("i_stop"))
    pairs = overlap_pairs(r, i, ("r_chrom", "r_start", "r_stop"), ("i_chrom", "i_start", "i_stop"))
    return pairs.select(
        "sample_id", *keys, "depth",
        (F.least("r_stop", "i_stop") - F.greatest("r_start", "i_start")).alias("overlap"),
    )


GRID_PARTS = 64


def each_sample(regions: DataFrame, samples: DataFrame) -> DataFrame:
    """Every region once for each sample.

    Samples are dealt into ``GRID_PARTS`` parts, and regions go to all of them, so that
    the grid comes from a join on the part and no row holds the whole sample list.
    """
    part = F.pmod(F.xxhash64("sample_id"), F.lit(GRID_PARTS))
    dealt = samples.select("sample_id").distinct().withColumn("_part", part)
    return regions.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(GRID_PARTS - 1).cast("long")))).join(dealt, "_part").drop("_part")


def depth_at(block_df: DataFrame, positions: DataFrame) -> DataFrame:
    """(sample_id, chrom, pos, depth) at single 1-based positions that some read covers.

    ``positions`` has distinct (sample_id, chrom, pos). The aligned blocks over a
    position are counted directly; depth elsewhere is never worked out.
    """
    b = block_df.select(F.col("sample_id").alias("b_sample"), F.col("chrom").alias("b_chrom"), F.col("start").alias("b_start"), F.col("stop").alias("b_stop"))
    at = positions.select("sample_id", "chrom", "pos").withColumn("start", F.col("pos") - 1).withColumn("stop", F.col("pos"))
    pairs = overlap_pairs(b, at, ("b_chrom", "b_start", "b_stop"), ("chrom", "start", "stop"), extra_keys=[("b_sample", "sample_id")])
    return pairs.groupBy("sample_id", "chrom", "pos").agg(F.count(F.lit(1)).cast("int").alias("depth"))


def region_sums(runs: DataFrame, regions: DataFrame, samples: DataFrame) -> DataFrame:
    """Depth sum and mean per sample and region; uncovered regions give 0."""
    sums = (
        runs_over_intervals(runs, regions, ["panel", "region_id"])
        .groupBy("sample_id", "panel", "region_id")
        .agg(F.sum(F.col("overlap") * F.col("depth")).alias("depth_sum"))
    )
    out = each_sample(regions, samples).join(sums, ["sample_id", "panel", "region_id"], "left").withColumn(
        "depth_sum", F.coalesce(F.col("depth_sum"), F.lit(0)).cast("bigint")
    )
    length = F.col("stop") - F.col("start")
    return out.withColumn("mean_depth", F.when(length > 0, F.col("depth_sum") / length))


def gene_depths(runs: DataFrame, regions: DataFrame, samples: DataFrame, threshold: int = 20) -> DataFrame:
    """(sample_id, gene, coding_bases, mean_depth, pct_ge_<threshold>) over each gene's merged regions.

    Regions are named by gene. Repeated and overlapping exons of a gene count once;
    a base that two genes share counts for both.
    """
    named = regions.where("name is not null").withColumn("panel", F.col("name"))
    merged = merge_regions(named).withColumnRenamed("panel", "gene")
    size = merged.groupBy("gene").agg(F.sum(F.col("stop") - F.col("start")).alias("coding_bases"))
    seen = runs_over_intervals(runs, merged, ["gene"]).groupBy("sample_id", "gene").agg(
        F.sum(F.col("overlap") * F.col("depth")).alias("depth_sum"), F.sum(F.when(F.col("depth") >= threshold, F.col("overlap"))).alias("deep")
    )
    out = each_sample(size, samples).join(seen, ["sample_id", "gene"], "left")
    depth, deep = (F.coalesce(c, F.lit(0)) for c in ("depth_sum", "deep"))
    return out.select(
        "sample_id", "gene", "coding_bases", (depth / F.col("coding_bases")).alias("mean_depth"), (100 * deep / F.col("coding_bases")).alias(f"pct_ge_{threshold}")
    )


def sample_panels(samples: DataFrame, panels=PANELS) -> DataFrame:
    return samples.select("sample_id", F.explode(F.array(*[F.lit(p) for p in panels])).alias("panel"))


def target_summary(runs: DataFrame, targets: DataFrame, samples: DataFrame) -> DataFrame:
    """Target size, mean depth and shares at the depth thresholds per sample and panel."""
    size = targets.groupBy("panel").agg(F.sum(F.col("stop") - F.col("start")).alias("target_bases"))
    ov = runs_over_intervals(runs, targets, ["panel"])
    aggs = [F.sum(F.col("overlap") * F.col("depth")).alias("depth_sum")] + [
        F.sum(F.when(F.col("depth") >= t, F.col("overlap")).otherwise(0)).alias(f"ge_{t}") for t in THRESHOLDS
    ]
    per = ov.groupBy("sample_id", "panel").agg(*aggs)
    out = sample_panels(samples).join(size, "panel").join(per, ["sample_id", "panel"], "left")
    tb = F.col("target_bases")
    cols = [
        "sample_id",
        "panel",
        tb.cast("bigint").alias("target_bases"),
        (F.coalesce(F.col("depth_sum"), F.lit(0)) / tb).alias("mean_depth"),
    ] + [(100.0 * F.coalesce(F.col(f"ge_{t}"), F.lit(0)) / tb).alias(f"pct_ge_{t}") for t in THRESHOLDS]
    return out.select(*cols)


def depth_histogram(runs: DataFrame, targets: DataFrame, samples: DataFrame) -> DataFrame:
    """Target bases per exact depth, 0 to the maximum, per sample and panel."""
    size = targets.groupBy("panel").agg(F.sum(F.col("stop") - F.col("start")).alias("target_bases"))
    ov = runs_over_intervals(runs, targets, ["panel"])
    hist = ov.groupBy("sample_id", "panel", "depth").agg(F.sum("overlap").alias("bases"))
    covered = hist.groupBy("sample_id", "panel").agg(
        F.sum("bases").alias("covered"), F.max("depth").alias("max_depth")
    )
    base = sample_panels(samples).join(size, "panel").join(covered, ["sample_id", "panel"], "left")
    base = base.withColumn("max_depth", F.coalesce(F.col("max_depth"), F.lit(0))).withColumn(
        "covered", F.coalesce(F.col("covered"), F.lit(0))
    )
    grid = base.select(
        "sample_id", "panel", "target_bases", "covered",
        F.explode(F.sequence(F.lit(0), F.col("max_depth").cast("int"))).alias("depth"),
    )
    out = grid.join(hist, ["sample_id", "panel", "depth"], "left").withColumn(
        "bases",
        F.when(F.col("depth") == 0, F.col("target_bases") - F.col("covered")).otherwise(
            F.coalesce(F.col("bases"), F.lit(0))
        ).cast("bigint"),
    )
    return out.select("sample_id", "panel", "depth", "bases", "target_bases")


def coverage_curve(hist: DataFrame) -> DataFrame:
    """Bases at each depth or more, and their share of the target."""
    w = Window.partitionBy("sample_id", "panel").orderBy(F.col("depth").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return hist.withColumn("bases_at_least", F.sum("bases").over(w).cast("bigint")).withColumn(
        "share_at_least", F.col("bases_at_least") / F.col("target_bases")
    )


def depth_quantiles(hist: DataFrame, quantiles=(0.5, 0.9)) -> DataFrame:
    """Exact depth at the requested quantiles from the per-depth histogram.

    The quantile q is the smallest depth whose cumulative base count reaches
    ``ceil(q * target_bases)``; the histogram has one row per depth value, so
    this needs no sort of the bases themselves.
    """
    w = Window.partitionBy("sample_id", "panel").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("cum", F.sum("bases").over(w))
    aggs = []
    for q in quantiles:
        need = F.greatest(F.ceil(F.lit(q) * F.col("target_bases")), F.lit(1))
        aggs.append(F.min(F.when(F.col("cum") >= need, F.col("depth"))).cast("int").alias(f"p{int(q * 100)}"))
    return cum.groupBy("sample_id", "panel").agg(*aggs)


def depth_uniformity(hist: DataFrame, low: float = 0.2, band: float = 0.2) -> DataFrame:
    """Fold-80 base penalty and the share of target bases near the mean depth.

    From the per-depth histogram (zero-depth bases included): ``mean_depth``
    over all target bases; ``p20_depth``, the smallest depth whose cumulative
    base count reaches ``ceil(low * target_bases)``; ``fold_80_penalty`` =
    mean / p20, the fold of extra sequencing that would lift 80% of target
    bases to the current mean (null when p20 is 0); and
    ``pct_within_20pct_of_mean``, 100 times the share of target bases whose
    depth lies within ``band`` of the mean. The windows run over one
    (sample, panel) histogram, one row per depth value, never over bases.
    """
    part = Window.partitionBy("sample_id", "panel")
    cum = part.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    h = hist.withColumn("cum", F.sum("bases").over(cum)).withColumn(
        "mean", F.sum(F.col("depth") * F.col("bases")).over(part) / F.col("target_bases")
    )
    need = F.greatest(F.ceil(F.lit(low) * F.col("target_bases")), F.lit(1))
    near = (F.col("depth") >= (1 - band) * F.col("mean")) & (F.col("depth") <= (1 + band) * F.col("mean"))
    out = h.groupBy("sample_id", "panel").agg(
        F.first("target_bases").cast("bigint").alias("target_bases"),
        F.first("mean").alias("mean_depth"),
        F.min(F.when(F.col("cum") >= need, F.col("depth"))).cast("int").alias("p20_depth"),
        F.sum(F.when(near, F.col("bases")).otherwise(0)).alias("near"),
    )
    return out.select(
        "sample_id",
        "panel",
        "target_bases",
        "mean_depth",
        "p20_depth",
        F.when(F.col("p20_depth") > 0, F.col("mean_depth") / F.col("p20_depth")).alias("fold_80_penalty"),
        (100.0 * F.col("near") / F.col("target_bases")).alias("pct_within_20pct_of_mean"),
    )
