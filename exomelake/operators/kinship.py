"""Kinship of all pairs of samples from the alleles that they share.

Writing a row for each pair of samples at each common allele would take the square of the
cohort for every allele. Instead samples stand in blocks, and alleles in slices. Two
blocks' genotypes in one slice are small matrices, whose products count what all pairs of
their samples share. One task adds these up over all slices for its pair of blocks,
holding one slice at a time, and sends only pairs worth reporting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exomelake.session import ship_package

PAIRS = "sample_a string, sample_b string, same_family boolean, kinship double, relation string"
#: Least kinship of each relation: identical twins or one person twice, first and second degree.
RELATIONS = (("same", 0.354), ("first", 0.177), ("second", 0.0884))
ROW = ["i", "j", "slice", "block", "ids", "place", "allele", "copies"]


class BlockPair:
    """Sums over all alleles for the samples of two blocks, which may be the same."""

    def __init__(self, i: int, j: int):
        self.blocks, self.ids = (i, j), {}
        self.slice, self.held = -1, {}
        self.both_het = self.seen = 0.0
        self.het: dict[int, np.ndarray] = {}
        self.hom: dict[int, np.ndarray] = {}

    def add(self, number: int, block: int, ids: list[str] | None, place: np.ndarray, allele: np.ndarray, copies: np.ndarray) -> None:
        if ids is not None:
            self.ids[block] = np.array(ids, object)
            self.het[block], self.hom[block] = np.zeros(len(ids)), np.zeros(len(ids))
            return
        if number != self.slice and self.held:
            self.multiply()
        self.slice = number
        self.held[block] = place, allele, copies

    def multiply(self) -> None:
        """Adds the slice at hand to the sums."""
        alleles = np.unique(np.concatenate([allele for _, allele, _ in self.held.values()]))
        one, two = {}, {}
        for block, (place, allele, copies) in self.held.items():
            at = np.searchsorted(alleles, allele)
            for table, n, total in ((one, 1, self.het), (two, 2, self.hom)):
                table[block] = np.zeros((len(self.ids[block]), len(alleles)), np.float32)
                table[block][place[copies == n], at[copies == n]] = 1
                total[block] += table[block].sum(1)
        i, j = self.blocks
        if i in one and j in one:
            self.both_het = self.both_het + one[i] @ one[j].T
            # Alleles with two copies in one sample of which the other has any.
            self.seen = self.seen + two[i] @ (one[j] + two[j]).T + (one[i] + two[i]) @ two[j].T
        self.held = {}

    def related(self) -> pa.RecordBatch:
        """The pairs in one family or with a relation."""
        if self.held:
            self.multiply()
        i, j = self.blocks
        a, b = self.ids[i], self.ids[j]
        opposite = self.hom[i][:, None] + self.hom[j] - self.seen
        total = self.het[i][:, None] + self.het[j]
        with np.errstate(all="ignore"):
            kinship = np.where(total > 0, (self.both_het - 2 * opposite) / total, np.nan)
        family = np.array([s[2:7] for s in a], object)[:, None] == np.array([s[2:7] for s in b], object)
        asked = family | (kinship >= RELATIONS[-1][1])
        if i == j:
            asked &= np.arange(len(a))[:, None] < np.arange(len(b))
        x, y = np.nonzero(asked)
        found = kinship[x, y]
        relation = np.select([found >= least for _, least in RELATIONS], [name for name, _ in RELATIONS], "none")
        pairs = np.sort(np.stack([a[x], b[y]]), axis=0) if len(x) else np.empty((2, 0), object)
        columns = [pa.array(pairs[0], pa.string()), pa.array(pairs[1], pa.string()), pa.array(family[x, y].astype(bool)), pa.array(found, pa.float64(), mask=np.isnan(found)), pa.array(relation.astype(object), pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["sample_a", "sample_b", "same_family", "kinship", "relation"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pair = None
    for batch in batches:
        i, j, number, block = (batch[c].to_pylist() for c in ROW[:4])
        for row in range(batch.num_rows):
            if pair is None or pair.blocks != (i[row], j[row]):
                if pair:
                    yield pair.related()
                pair = BlockPair(i[row], j[row])
            ids = batch["ids"][row].as_py()
            pair.add(number[row], block[row], ids, *([None] * 3 if ids else [batch[c][row].values.to_numpy() for c in ROW[5:]]))
    if pair:
        yield pair.related()


def related_pairs(genotypes: DataFrame, samples: DataFrame, block: int = 1024, alleles: int = 4096) -> DataFrame:
    """(sample_a, sample_b, same_family, kinship, relation) of pairs in one family or with a relation.

    ``genotypes`` has one row for each sample and allele that it carries, with its
    ``copies`` (1 or 2); ``samples`` lists all samples. About ``block`` samples and
    ``alleles`` alleles are multiplied at once. Kinship is null where neither sample is
    heterozygous anywhere. Characters 3 to 7 of an ID name the family.
    """
    ship_package(genotypes.sparkSession)
    listed = samples.select("sample_id").where("sample_id is not null").distinct()
    blocks = max(1, -(-listed.count() // block))
    numbered = listed.withColumn("block", F.pmod(F.xxhash64("sample_id"), F.lit(blocks)))
    numbered = numbered.withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy("sample_id")) - 1)
    allele = F.xxhash64("chrom", "pos", "ref", "alt")
    slices = max(1, -(-(genotypes.select(F.approx_count_distinct(allele)).first()[0] or 0) // alleles))
    carried = genotypes.select("sample_id", allele.alias("allele"), F.least(F.col("copies"), F.lit(2)).cast("int").alias("copies"))
    carried = carried.join(numbered, "sample_id").withColumn("slice", F.pmod("allele", F.lit(slices)))
    data = carried.groupBy("slice", "block").agg(*[F.collect_list(c).alias(c) for c in ROW[5:]]).withColumn("ids", F.lit(None).cast("array<string>"))
    heads = numbered.groupBy("block").agg(F.array_sort(F.collect_list("sample_id")).alias("ids")).withColumn("slice", F.lit(-1).cast("long"))
    rows = data.unionByName(heads, allowMissingColumns=True)
    # Each block meets every block, itself included, once.
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    rows = rows.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).select(*ROW)
    return rows.repartition(blocks * (blocks + 1) // 2, "i", "j").sortWithinPartitions("i", "j", "slice", "block").mapInArrow(_compare, PAIRS)
