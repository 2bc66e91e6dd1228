"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
the columns of ``documents``; the last adds token ids.  ``folder`` also holds
``labels``.  Between stages the documents are written as Parquet to the shared
checkpoint folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import bpe, curriculum, line_dedup, near_duplicates, quality, queries
from canopy.session import materialize
from canopy.sources.tables import read_table


def _renamed(docs: DataFrame, *added: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns that an operator would replace set aside, and the names that bring them back."""
    aside = {c: f"input {c}" for c in docs.columns if c.lower() in added}
    return docs.withColumnsRenamed(aside), {new: old for old, new in aside.items()}


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null counts as the empty text.  Repeated rows are judged alike.
    """
    model = queries.quality_model(docs, read_table(spark, folder, "labels"))
    docs, names = _renamed(docs, "score")
    good = quality.score_quality(docs, model).where(F.col("score") >= quality.REJECT_BELOW)
    return good.drop("score").withColumnsRenamed(names)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left.

    Null and empty texts stay as they are.  Rows equal in id and text are treated alike.
    """
    docs, names = _renamed(docs, "removed_lines", "shortened_lines")
    cut = line_dedup.remove_repeated_lines(docs)
    changed = F.size("removed_lines") + F.size("shortened_lines") > 0
    return (cut.where(~changed | (F.col("text") != ""))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .drop("removed_lines", "shortened_lines").withColumnsRenamed(names))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies.

    Of rows equal in id and text one stays.  Different texts under one id count
    as one document: all go if any of them is a near-copy of a smaller id.
    """
    groups = near_duplicates.jaccard_components(docs)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take sources by weight, repeating documents where a source is short, in training order.

    A null source is a source of its own.  Texts without words, null ones too, use up no share:
    they come along each time their whole source is taken.
    """
    return curriculum.in_training_order(docs, curriculum.curriculum(docs, queries.source_weights(docs)))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every text; null and empty texts have none."""
    return bpe.encode_texts(docs, queries.vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
