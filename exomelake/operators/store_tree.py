"""A store listing completed to whole trees, with the size of each folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exomelake.functions.columns import file_name, store_root


def folders_above(path: str = "path") -> Column:
    """All folders above a path, from the top one down."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))


def complete_tree(entries: DataFrame) -> DataFrame:
    """(store, path, name, is_dir, listed, size, files, bytes): every entry, and the folders that the listing omits.

    Omitted folders are those between an entry and its store's root. ``files`` and
    ``bytes`` count what lies at any depth below a folder. Each file adds to all
    folders above it, which are few, and the sums combine before they are shuffled.
    """
    size = F.when(~F.col("is_dir"), F.col("size"))
    once = entries.groupBy("store", "path").agg(F.max("is_dir").alias("is_dir"), F.max("size").alias("size")).withColumn("size", size)
    above = once.withColumn("above", folders_above())
    omitted = F.filter("above", lambda folder: folder.startswith(F.concat(store_root("path"), F.lit("/"))))
    found = once.withColumn("listed", F.lit(True)).unionByName(
        above.select("store", F.explode(omitted).alias("path")).distinct().withColumn("listed", F.lit(False)), allowMissingColumns=True
    )
    # A listed folder wins over the same one added.
    tree = found.groupBy("store", "path").agg(F.max("listed").alias("listed"), F.coalesce(F.max("is_dir"), F.lit(True)).alias("is_dir"), F.max("size").alias("size"))
    totals = above.where("not is_dir").select("store", F.explode("above").alias("path"), "size")
    totals = totals.groupBy("store", "path").agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"))
    below = [F.when(F.col("is_dir"), F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in ("files", "bytes")]
    return tree.join(totals, ["store", "path"], "left").select("store", "path", file_name("path").alias("name"), "is_dir", "listed", "size", *below)
