"""Operators over the file catalog of the two stores and the sample registry.

The store listing (``store_entries``) may repeat rows; every operator first
reduces it to one row per (store, path). Location and resolution rules count
matches per sample with ordinary aggregations, so a sample under two roots is
reported as ambiguous rather than resolved by whichever row came last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exomelake.functions.columns import (
    PANELS,
    PRIMARY_ROOTS,
    SAMPLE_ID_PATTERN,
    below_root,
    clean_sample_id,
    file_name,
    normalise_sample_id,
    parent_dir,
    sample_in_path,
)

FASTQ_NAME = r"\.(fastq|fq)(\.gz|\.bz2)?$"


def _status(count_col: str):
    c = F.col(count_col)
    return F.when(c == 0, F.lit("missing")).when(c == 1, F.lit("found")).otherwise(F.lit("ambiguous"))


# --------------------------------------------------------------------------- listing


def file_entries(store_entries: DataFrame) -> DataFrame:
    """Distinct non-folder entries, one row per (store, path)."""
    return store_entries.filter(~F.col("is_dir")).dropDuplicates(["store", "path"])


def folder_entries(store_entries: DataFrame) -> DataFrame:
    """Distinct folder entries, one row per (store, path)."""
    return store_entries.filter(F.col("is_dir")).select("store", "path", "name").dropDuplicates(
        ["store", "path"]
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Add sample_id, kind, producer and compression from path and name."""
    name = F.col("name")
    path = F.col("path")
    folder_name = file_name(parent_dir(path))
    kind = (
        F.when(name.endswith(".md5"), "md5")
        .when(name.endswith(".bai"), "bai")
        .when(name.endswith(".bam"), "bam")
        .when(name.rlike(FASTQ_NAME), "fastq")
        .when(name.endswith(".extract_consensus.annotated.vcf"), "annotated_vcf")
        .when(name.endswith(".extract_consensus.vcf"), "consensus_vcf")
        .when(name.endswith(".vcf"), "caller_vcf")
        .when(folder_name == "stats", "report")
        .otherwise("other")
    )
    folders = parent_dir(path)
    producer = (
        F.when(folders.rlike(r"(^|/)(by_pipeline|called_by_pipeline)(/|$)"), "pipeline")
        .when(folders.rlike(r"(^|/)by_seq_center(/|$)"), "center")
    )
    compression = F.when(name.endswith(".gz"), "gz").when(name.endswith(".bz2"), "bz2")
    return (
        files.withColumn("sample_id", sample_in_path(path))
        .withColumn("kind", kind)
        .withColumn("producer", producer)
        .withColumn("compression", compression)
    )


def select_artifacts(classified: DataFrame) -> DataFrame:
    """Current FASTQ and BAM files: no archive placeholders, no older runs."""
    rel = F.coalesce(below_root("path"), F.col("path"))
    stale = F.lower(rel).contains("archive") | rel.rlike(r"(^|/)wes[0-9]{2}/")
    return classified.filter(F.col("kind").isin("fastq", "bam") & ~stale)


# --------------------------------------------------------------------------- registry


def registry_samples(individuals: DataFrame, validate: bool = False) -> DataFrame:
    """Distinct registered sample IDs (trimmed, upper-cased, nulls dropped)."""
    sid = normalise_sample_id("boid") if validate else clean_sample_id("boid")
    return individuals.select(sid.alias("sample_id")).filter(F.col("sample_id").isNotNull()).distinct()


def import_registry(individuals: DataFrame, call_sets: DataFrame) -> DataFrame:
    """Individuals with normalised IDs, validity, duplicates and call-set counts."""
    counts = (
        call_sets.filter(F.col("individual_id").isNotNull())
        .groupBy("individual_id")
        .agg(F.count(F.lit(1)).alias("call_set_count"))
    )
    people = individuals.select("id", "boid", normalise_sample_id("boid").alias("sample_id"))
    # Counted apart: invalid IDs are null, and a window would bring them all into one task.
    repeated = people.where("sample_id is not null").groupBy(F.col("sample_id").alias("repeated")).count().where("count > 1")
    dup = F.col("repeated").isNotNull()
    return (
        people.join(repeated, F.col("sample_id") == F.col("repeated"), "left")
        .join(counts, people["id"] == counts["individual_id"], "left")
        .select(
            "id",
            "boid",
            "sample_id",
            F.col("sample_id").isNotNull().alias("valid"),
            F.coalesce(F.col("call_set_count"), F.lit(0)).cast("bigint").alias("call_set_count"),
            dup.alias("duplicate"),
        )
    )


def samples_without_calls(individuals: DataFrame, call_sets: DataFrame) -> DataFrame:
    """Registry rows whose id no call set names (null ids match nothing)."""
    loaded = call_sets.select(F.col("individual_id").alias("id")).filter(F.col("id").isNotNull())
    return individuals.select("id", "boid").join(loaded, "id", "left_anti")


def samples_of_year(individuals: DataFrame, year: int) -> DataFrame:
    yy = f"{year % 100:02d}"
    return registry_samples(individuals, validate=True).filter(F.substring("sample_id", 3, 2) == yy)


# --------------------------------------------------------------------------- location


def primary_sample_folders(store_entries: DataFrame) -> DataFrame:
    """Primary-store folders named like a sample, with their root."""
    folders = folder_entries(store_entries).filter(F.col("store") == "primary")
    root = F.lit(None).cast("string")
    for r in PRIMARY_ROOTS:
        root = F.when(F.col("path").startswith(r + "/"), F.lit(r)).otherwise(root)
    return folders.withColumn("root", root).filter(F.col("root").isNotNull())


def locate(samples: DataFrame, store_entries: DataFrame) -> DataFrame:
    """Status and root of each sample's folder among the primary roots."""
    folders = primary_sample_folders(store_entries).select(
        F.col("name").alias("sample_id"), "root", F.col("path").alias("folder")
    )
    per = folders.groupBy("sample_id").agg(
        F.count_distinct("root").alias("root_count"), F.min("root").alias("_root")
    )
    out = samples.join(per, "sample_id", "left").withColumn(
        "root_count", F.coalesce(F.col("root_count"), F.lit(0)).cast("int")
    )
    return out.withColumn("status", _status("root_count")).withColumn(
        "root", F.when(F.col("root_count") == 1, F.col("_root"))
    ).drop("_root")


def sample_index(individuals: DataFrame, store_entries: DataFrame) -> DataFrame:
    """Registered samples and those with a folder in any store, with the folders where their files belong.

    The call folder's name is the one that holds ``called_by_pipeline`` for most
    listed files. Samples without a single primary root have no folders.
    """
    registered = registry_samples(individuals, validate=True).withColumn("registered", F.lit(True))
    named = folder_entries(store_entries).where(F.col("name").rlike(SAMPLE_ID_PATTERN)).select(F.col("name").alias("sample_id"))
    samples = registered.unionByName(named.distinct().withColumn("registered", F.lit(False)))
    samples = samples.groupBy("sample_id").agg(F.max("registered").alias("registered"))
    holder = F.regexp_extract("path", r"([^/]+)/called_by_pipeline/", 1).alias("calls")
    calls = file_entries(store_entries).select(holder).where("calls != ''").groupBy("calls").count()
    calls = calls.orderBy(F.desc("count"), "calls").limit(1).select("calls")
    year = F.concat(F.lit("20"), F.substring("sample_id", 3, 2))
    case_no = F.substring("sample_id", 5, 3)
    # A null root makes the whole path null.
    folder = F.concat("root", F.lit("/"), year, F.lit("/"), case_no, F.lit("/"), "sample_id", F.lit("/wes/"))
    return locate(samples, store_entries).join(F.broadcast(calls), F.lit(True), "left").select(
        "sample_id",
        "registered",
        year.alias("year"),
        case_no.alias("case_no"),
        F.substring("sample_id", 8, 2).alias("individual"),
        "status",
        "root",
        F.concat(folder, F.lit("reads")).alias("reads_dir"),
        F.concat(folder, F.lit("alignments/by_pipeline")).alias("alignments_dir"),
        F.concat(folder, "calls", F.lit("/called_by_pipeline")).alias("calls_dir"),
    )


def locate_cases(individuals: DataFrame, store_entries: DataFrame) -> DataFrame:
    """Status and root of each registered case folder ``<root>/<year>/<case>``."""
    cases = (
        registry_samples(individuals, validate=True)
        .select(
            F.concat(F.lit("20"), F.substring("sample_id", 3, 2)).alias("year"),
            F.substring("sample_id", 5, 3).alias("case_no"),
        )
        .distinct()
    )
    folders = primary_sample_folders(store_entries)
    case_dirs = folders.select(
        "root",
        F.regexp_extract("path", r"^.*/([^/]+)/([^/]+)$", 1).alias("year"),
        F.regexp_extract("path", r"^.*/([^/]+)/([^/]+)$", 2).alias("case_no"),
        "path",
    ).filter(F.col("path") == F.concat_ws("/", "root", "year", "case_no"))
    per = case_dirs.groupBy("year", "case_no").agg(
        F.count_distinct("root").alias("root_count"), F.min("root").alias("_root")
    )
    out = cases.join(per, ["year", "case_no"], "left").withColumn(
        "root_count", F.coalesce(F.col("root_count"), F.lit(0)).cast("int")
    )
    return out.select(
        "year",
        "case_no",
        _status("root_count").alias("status"),
        F.when(F.col("root_count") == 1, F.col("_root")).alias("root"),
        "root_count",
    )


def resolve_per_store(samples: DataFrame, candidates: DataFrame, with_empty: bool = False) -> DataFrame:
    """Exactly-one resolution of candidate files per (sample, store)."""
    stores = samples.select(
        "sample_id", F.explode(F.array(F.lit("primary"), F.lit("archive"))).alias("store")
    )
    per = candidates.groupBy("sample_id", "store").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.min("path").alias("_path"),
        F.min("size").alias("_size"),
    )
    out = stores.join(per, ["sample_id", "store"], "left").withColumn(
        "candidates", F.coalesce(F.col("candidates"), F.lit(0)).cast("int")
    )
    one = F.col("candidates") == 1
    status = _status("candidates")
    if with_empty:
        status = F.when(
            one & (F.coalesce(F.col("_size"), F.lit(0)) <= 0), F.lit("empty")
        ).otherwise(status)
    return out.select(
        "sample_id", "store", status.alias("status"), F.when(one, F.col("_path")).alias("path"), "candidates"
    )


# --------------------------------------------------------------------------- audit


def sample_folder_of(path_col: str = "path"):
    """The leading part of a path up to its first sample-named folder."""
    d = F.regexp_extract(F.col(path_col), r"^(.*?/BO[0-9]{7})/", 1)
    return F.when(d != "", d)


def audit_missing_calls(
    individuals: DataFrame, call_sets: DataFrame, store_entries: DataFrame
) -> DataFrame:
    """Registered samples without calls: folder status, root and raw-data backlog."""
    people = individuals.select("id", clean_sample_id("boid").alias("sample_id")).filter(
        F.col("sample_id").isNotNull()
    )
    loaded = call_sets.select(F.col("individual_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    with_calls = people.join(loaded, "id", "left_semi").select("sample_id").distinct()
    without = people.select("sample_id").distinct().join(with_calls, "sample_id", "left_anti")
    located = locate(without, store_entries)

    folders = primary_sample_folders(store_entries).select(
        F.col("name").alias("sample_id"), "root", F.col("path").alias("folder")
    )
    files = file_entries(store_entries).filter(F.col("store") == "primary")
    files = files.withColumn("folder", sample_folder_of()).filter(F.col("folder").isNotNull())
    name = F.col("name")
    flags = (
        files.join(folders, "folder")
        .groupBy("sample_id", "root")
        .agg(
            F.max(name.endswith(".extract_consensus.vcf").cast("int")).alias("has_vcf"),
            F.max(name.endswith(".bam").cast("int")).alias("has_bam"),
            F.max(name.rlike(FASTQ_NAME).cast("int")).alias("has_fastq"),
        )
    )
    out = located.join(flags, ["sample_id", "root"], "left")
    backlog = (
        F.when(F.col("status") != "found", F.lit(None).cast("string"))
        .when(F.col("has_vcf") == 1, "vcf")
        .when(F.col("has_bam") == 1, "bam")
        .when(F.col("has_fastq") == 1, "fastq")
        .otherwise("none")
    )
    return out.select("sample_id", "status", "root", backlog.alias("backlog"))


# --------------------------------------------------------------------------- pending work


def pending_annotation(store_entries: DataFrame) -> DataFrame:
    """Consensus files without a non-empty annotated sibling in the same store."""
    files = file_entries(store_entries)
    consensus = files.filter(F.col("name").endswith(".extract_consensus.vcf")).select(
        "store",
        "path",
        F.regexp_replace("path", r"\.extract_consensus\.vcf$", ".extract_consensus.annotated.vcf").alias(
            "sibling"
        ),
    )
    done = files.filter(F.col("size") > 0).select("store", F.col("path").alias("sibling"))
    return consensus.join(done, ["store", "sibling"], "left_anti").select(
        "store", "path", F.substring_index(file_name("path"), ".", 1).alias("sample_id")
    )


def pending_alignment(store_entries: DataFrame) -> DataFrame:
    """Samples with a data folder but no pipeline BAM in either store."""
    samples = (
        folder_entries(store_entries)
        .filter(F.col("name").rlike(SAMPLE_ID_PATTERN))
        .select(F.col("name").alias("sample_id"))
        .distinct()
    )
    # A BAM path may name several sample folders; every one of them counts.
    done = (
        file_entries(store_entries)
        .filter(F.col("name").endswith(".bam"))
        .select(
            F.explode(
                F.regexp_extract_all("path", F.lit(r"/(BO[0-9]{7})/wes/alignments/by_pipeline/"), 1)
            ).alias("sample_id")
        )
        .distinct()
    )
    return samples.join(done, "sample_id", "left_anti")


def expected_reports(sample_folders: DataFrame) -> DataFrame:
    """The seven coverage reports expected under ``<folder>/stats/`` per sample."""
    reports = [(p, f"cov_{p}_{{s}}_detail.txt") for p in PANELS] + [("ensembl_bedcov", "ensembl_{s}.bedcov.csv")]
    arr = F.array(
        *[
            F.struct(
                F.lit(r).alias("report"),
                F.concat(
                    F.col("folder"),
                    F.lit("/stats/"),
                    F.lit(tmpl.split("{s}")[0]),
                    F.col("sample_id"),
                    F.lit(tmpl.split("{s}")[1]),
                ).alias("report_path"),
            )
            for r, tmpl in reports
        ]
    )
    return sample_folders.select("sample_id", "folder", F.explode(arr).alias("r")).select(
        "sample_id", "folder", "r.report", "r.report_path"
    )


def pipeline_bam_folders(store_entries: DataFrame) -> DataFrame:
    """(sample, folder) for each primary-store folder holding the sample's pipeline BAM."""
    files = file_entries(store_entries).filter(
        (F.col("store") == "primary") & F.col("name").endswith(".bam")
    )
    cand = files.select(
        "name",
        parent_dir("path").alias("folder"),
        F.explode(
            F.regexp_extract_all("path", F.lit(r"/(BO[0-9]{7})/wes/alignments/by_pipeline/"), 1)
        ).alias("sample_id"),
    ).filter(F.col("name").startswith(F.col("sample_id")))
    return cand.select("sample_id", "folder").distinct()


def pending_reports(store_entries: DataFrame) -> DataFrame:
    """Coverage reports not yet stored (missing or empty) per sample and folder."""
    expected = expected_reports(pipeline_bam_folders(store_entries))
    stored = (
        file_entries(store_entries)
        .filter((F.col("store") == "primary") & (F.col("size") > 0))
        .select(F.col("path").alias("report_path"))
    )
    return expected.join(stored, "report_path", "left_anti").select("sample_id", "folder", "report")


def report_freshness(store_entries: DataFrame) -> DataFrame:
    """Stored coverage and homozygosity reports against the file each was computed from.

    Coverage reports are the seven expected under each primary pipeline BAM
    folder that are listed there; their source is the sample's newest
    pipeline BAM in that folder. Homozygosity reports are
    ``<calls>/stats/<sample>.roh.tsv`` in either store; their source is
    ``<calls>/<sample>.extract_consensus.annotated.vcf`` in the same store.
    ``status`` is ``stale`` when the report was modified before its source
    (it predates the data it describes), ``fresh`` otherwise, ``unknown``
    when either modified time is missing, and ``no_source`` when the source
    is not listed. All matching is by path
    equi-joins, so the work grows with the listing only.
    """
    files = file_entries(store_entries)
    bams = files.filter((F.col("store") == "primary") & F.col("name").endswith(".bam")).select(
        "path", "modified", "name", parent_dir("path").alias("folder"),
        F.explode(F.regexp_extract_all("path", F.lit(r"/(BO[0-9]{7})/wes/alignments/by_pipeline/"), 1)).alias(
            "sample_id"
        ),
    ).filter(F.col("name").startswith(F.col("sample_id")))
    newest = bams.groupBy("sample_id", "folder").agg(
        F.coalesce(F.max_by("path", "modified"), F.min("path")).alias("source_path"),
        F.max("modified").alias("source_modified"),
    ).withColumn("source_listed", F.lit(True))
    stored = files.select(
        "store", F.col("path").alias("report_path"), F.col("modified").alias("report_modified")
    )
    coverage = (
        expected_reports(newest.select("sample_id", "folder"))
        .join(stored.filter(F.col("store") == "primary"), "report_path")
        .join(newest, ["sample_id", "folder"])
        .select(
            "store", "sample_id", "report", "report_path", "report_modified", "source_path", "source_modified",
            "source_listed",
        )
    )
    roh = files.filter(F.col("name").endswith(".roh.tsv") & (file_name(parent_dir("path")) == "stats")).select(
        "store",
        F.regexp_replace("name", r"\.roh\.tsv$", "").alias("sample_id"),
        F.lit("roh").alias("report"),
        F.col("path").alias("report_path"),
        F.col("modified").alias("report_modified"),
        parent_dir(parent_dir("path")).alias("calls_dir"),
    )
    sources = files.select(
        "store", F.col("path").alias("source_path"), F.col("modified").alias("source_modified"),
        F.lit(True).alias("source_listed"),
    )
    roh = roh.withColumn(
        "source_path", F.concat("calls_dir", F.lit("/"), "sample_id", F.lit(".extract_consensus.annotated.vcf"))
    ).join(sources, ["store", "source_path"], "left")
    out = coverage.unionByName(roh.drop("calls_dir"))
    status = (
        F.when(F.col("source_listed").isNull(), "no_source")
        .when(F.col("report_modified").isNull() | F.col("source_modified").isNull(), "unknown")
        .when(F.col("report_modified") < F.col("source_modified"), "stale")
        .otherwise("fresh")
    )
    return out.withColumn("status", status).drop("source_listed")


# --------------------------------------------------------------------------- checksums


def sidecar_digests(store_entries: DataFrame) -> DataFrame:
    """Valid digests from ``md5sums/<name>.md5`` sidecars, keyed by the checked path."""
    sidecars = file_entries(store_entries).filter(
        F.col("name").endswith(".md5") & (file_name(parent_dir("path")) == "md5sums")
    )
    body = F.regexp_replace(F.coalesce(F.col("body"), F.lit("")), r"^\s+|\s+$", "")
    digest = F.lower(F.substring(body, 1, 32))
    checked = F.concat(
        parent_dir(parent_dir("path")), F.lit("/"), F.regexp_replace("name", r"\.md5$", "")
    )
    return (
        sidecars.select("store", checked.alias("path"), digest.alias("sidecar_md5"))
        .filter(F.col("sidecar_md5").rlike("^[0-9a-f]{32}$"))
        .groupBy("store", "path")
        .agg(F.min("sidecar_md5").alias("sidecar_md5"))
    )


def checksum_manifest(store_entries: DataFrame) -> DataFrame:
    """Digest per data file: the sidecar's, else the store's own, else none."""
    data = file_entries(store_entries).filter(~F.col("name").endswith(".md5"))
    joined = data.join(sidecar_digests(store_entries), ["store", "path"], "left")
    md5 = F.coalesce(F.col("sidecar_md5"), F.lower(F.col("content_md5")))
    origin = (
        F.when(F.col("sidecar_md5").isNotNull(), "sidecar")
        .when(F.col("content_md5").isNotNull(), "computed")
    )
    return joined.select("store", "path", "name", md5.alias("md5"), origin.alias("origin"))


def verify_checksums(store_entries: DataFrame) -> DataFrame:
    """ok / mismatch / missing_checksum / no_digest per transferred data file."""
    checked = classify_files(file_entries(store_entries)).filter(
        F.col("kind").isin("fastq", "bam", "consensus_vcf", "annotated_vcf")
    )
    joined = checked.join(sidecar_digests(store_entries), ["store", "path"], "left")
    status = (
        F.when(F.col("sidecar_md5").isNull(), "missing_checksum")
        .when(F.col("content_md5").isNull(), "no_digest")
        .when(F.col("sidecar_md5") == F.lower(F.col("content_md5")), "ok")
        .otherwise("mismatch")
    )
    return joined.select("store", "path", "sample_id", "kind", status.alias("status"))


# --------------------------------------------------------------------------- migration


def store_sync_plan(store_entries: DataFrame) -> DataFrame:
    """Per path below the store roots: copy to archive, to primary, same or conflict."""
    # Paths outside the three roots keep their full path as the key.
    files = file_entries(store_entries).withColumn("rel_path", F.coalesce(below_root("path"), F.col("path")))
    prim = F.col("store") == "primary"
    per = files.groupBy("rel_path").agg(
        F.count(F.when(prim, 1)).alias("n_primary"),
        F.count(F.when(~prim, 1)).alias("n_archive"),
        F.max(F.when(prim, F.col("size"))).alias("p_size"),
        F.max(F.when(~prim, F.col("size"))).alias("a_size"),
        F.max(F.when(prim, F.lower("content_md5"))).alias("p_md5"),
        F.max(F.when(~prim, F.lower("content_md5"))).alias("a_md5"),
    )
    same = (
        (F.col("n_primary") == 1)
        & (F.col("n_archive") == 1)
        & (F.col("p_size") == F.col("a_size"))
        & (F.col("p_md5") == F.col("a_md5"))
    )
    action = (
        F.when((F.col("n_archive") == 0) & (F.col("n_primary") == 1), "to_archive")
        .when(F.col("n_primary") == 0, "to_primary")
        .when(same, "same")
        .otherwise("conflict")
    )
    return per.select("rel_path", action.alias("action"))


# --------------------------------------------------------------------------- publishing


def route_outputs(individuals: DataFrame, store_entries: DataFrame) -> DataFrame:
    """Destination in the primary store of each pipeline result file.

    VCFs (caller, consensus, annotated) go to the call folder and the BAM
    and its index to the alignment folder of the sample's primary root. A
    sample with no primary root, or with two, has no destination: its files get
    the action ``missing`` or ``ambiguous``.
    """
    files = classify_files(file_entries(store_entries)).filter(
        (F.col("producer") == "pipeline")
        & F.col("kind").isin("caller_vcf", "consensus_vcf", "annotated_vcf", "bam", "bai")
        & F.col("sample_id").isNotNull()
    )
    samples = files.select("sample_id").distinct()
    located = locate(samples, store_entries).select(
        "sample_id", F.col("root").alias("dest_root"), F.col("status").alias("located")
    )
    rel = F.regexp_extract(below_root("path"), r"^(.*?/BO[0-9]{7})/wes/", 1)
    f = files.join(located, "sample_id", "left").withColumn("rel_sample", rel)
    folder = F.when(F.col("kind").isin("bam", "bai"), F.lit("alignments/by_pipeline")).otherwise(
        F.regexp_extract("path", r"/wes/([^/]+/called_by_pipeline)(/|$)", 1)
    )
    dest = F.concat(F.col("dest_root"), F.lit("/"), F.concat_ws("/", F.col("rel_sample"), F.lit("wes"), folder, F.col("name")))
    return f.filter(F.col("rel_sample") != "").select(
        "sample_id",
        "store",
        "path",
        "kind",
        dest.alias("dest_path"),
        F.when(F.col("dest_root").isNull(), F.col("located"))
        .when((F.col("store") == "primary") & (F.col("path") == dest), "in_place")
        .otherwise("copy")
        .alias("action"),
    )


def publish_status(routes: DataFrame, store_entries: DataFrame) -> DataFrame:
    """Digest check of each routed file against what sits at its destination.

    ``published`` when the destination holds the same digest, ``pending``
    when nothing is there yet, ``conflict`` when it differs and
    ``unverified`` when either digest is unknown. A file without a destination
    keeps the reason from its route.
    """
    digests = checksum_manifest(store_entries).select("store", "path", "md5")
    src = routes.join(digests, ["store", "path"], "left")
    dst = digests.filter(F.col("store") == "primary").select(
        F.col("path").alias("dest_path"), F.col("md5").alias("dest_md5")
    )
    present = file_entries(store_entries).filter(F.col("store") == "primary").select(
        F.col("path").alias("dest_path"), F.lit(True).alias("exists")
    )
    j = src.join(dst, "dest_path", "left").join(present, "dest_path", "left")
    status = (
        F.when(F.col("dest_path").isNull(), F.col("action"))
        .when(F.col("exists").isNull(), "pending")
        .when(F.col("md5").isNull() | F.col("dest_md5").isNull(), "unverified")
        .when(F.col("md5") == F.col("dest_md5"), "published")
        .otherwise("conflict")
    )
    return j.select("sample_id", "store", "path", "kind", "dest_path", "md5", status.alias("status"))
