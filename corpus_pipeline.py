"""From raw documents to training sequences: language, near copies, repeated strings, packing.

``run`` applies the stages in order. Each one is written as Parquet below
``spark.checkpoint.dir`` and read again, so that a lost executor costs no earlier
stage and each sees the others' decisions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exomelake.llm.common import tokenizer_spec
from exomelake.llm.language import UNKNOWN, fit_language_model, held_out, predict_language
from exomelake.llm.ngram_join import similar_groups
from exomelake.llm.packing import pack_pieces, token_pieces
from exomelake.llm.substrings import remove_substrings
from exomelake.session import work_dir


def with_others(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all columns but the text in one, so that none can clash with what a stage adds."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))


def as_before(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, from rows made by ``with_others``."""
    return rows.select(*[F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus' languages; those without a letter or a clear language go."""
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    marked = predict_language(with_others(docs), model, keep=True)
    return as_before(marked.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and one row for each id: the first in text order.

    Rows without an id can't be told apart as documents and stay.
    """
    copies = similar_groups(docs).where("component_id < doc_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    row = F.struct(*docs.columns)
    once = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by(row, F.to_json(row)).alias("row")).select("row.*")
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(once)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the strings of 50 bytes that an earlier document has; documents with nothing left go."""
    cut = remove_substrings(with_others(docs)).where("n_removed < n_symbols or n_symbols = 0")
    # A cut can split a character; what is left of it goes.
    text = F.translate(F.expr("make_valid_utf8(cast(kept as string))"), "�", "")
    left = as_before(cut.withColumn("text", text), docs)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_pieces(token_pieces(docs, tokenizer_spec(spark, "byte_bpe_50k.json")))


STAGES = [
    ("language identification", known_language),
    ("n-gram similarity join", one_of_each_group),
    ("repeated substrings", without_repeats),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the folder's ``documents``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = f"{work_dir(spark, 'corpus_pipeline')}/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
