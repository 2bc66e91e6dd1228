"""Ready-to-run reports over a folder of corpus tables, one per operator of this package.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding, label) as
Parquet.  Vocabulary files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import (
    bpe,
    chat,
    collocations,
    conversation_repair,
    curriculum,
    embedding_duplicates,
    line_dedup,
    near_duplicates,
    nearest,
    quality,
    repeated_bytes,
    sharding,
    token_counts,
)
from canopy.operators.numbering import dense_sequence
from canopy.session import materialize
from canopy.sources.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return near_duplicates.jaccard_components(read_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal vectors that each vector belongs to, within its label."""
    return embedding_duplicates.embedding_components(read_table(spark, folder, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with passages cut that an earlier one has, and the numbers of the lines removed."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document takes, and whether it fits a window of 1024."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    coded = bpe.encode_texts(docs, vocabulary("byte_bpe_50k.tiktoken"), decoded=True)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and digest what can be read back from the result."""
    made = chat.format_conversations(turns.withColumn("parts", chat.text_parts(F.col("text"))))
    read = made.withColumn("turns", chat.read_turns(F.col("formatted"))).withColumn(
        "learned", chat.loss_text(F.col("formatted"), F.col("loss_spans")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors for every fiftieth one."""
    rows = read_table(spark, folder, "embeddings")
    return nearest.nearest_neighbours(rows, rows.where("vec_id % 50 = 0"), nearest=5)


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, repeating, for sources by name (null last): the heaviest fade over training, the lightest grow."""
    named = docs.select("source", F.col("source").isNull().alias("missing")).distinct()
    kind = (F.col("seq") % 3).cast("int")
    return dense_sequence(named, ["missing", "source"], start=0).select(
        "source", F.get(F.array(*map(F.lit, (6.0, 2.0, 0.5))), kind).alias("start"),
        F.get(F.array(*map(F.lit, (4.0, 2.0, 1.5))), kind).alias("end"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document training takes when sources are mixed by weight, in training order."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "source"])
    return curriculum.curriculum(docs, source_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"), "source", "positions")


def held_out() -> Column:
    """Whether a document is kept from fitting: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.LineModel:
    """A model fitted on at most ``quality.SAMPLE`` labelled documents that aren't held out.

    They are drawn by a hash of their ids, so that only drawn texts move.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(quality.SAMPLE)
    return quality.fit_on(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it would be kept."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    scored = quality.score_quality(docs, quality_model(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= quality.REJECT_BELOW).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes in which equal texts stay together."""
    return sharding.balanced_shards(read_table(spark, folder, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most, of those that occur 100 times or more."""
    return collocations.collocations(read_table(spark, folder, "documents", ["text", "lang"]), min_count=100, top=2000)


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document an earlier place has in strings of 100 bytes, and a digest of what is left."""
    cut = repeated_bytes.remove_repeated_bytes(read_table(spark, folder, "documents", ["doc_id", "text"]))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x.end - x.start)
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), gone.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"),
                      F.sha2(F.coalesce("kept", F.lit("").cast("binary")), 256).alias("kept_sha256"))


def repaired_conversation_digests(ids: DataFrame, turns: DataFrame) -> DataFrame:
    """For each conversation of ``ids`` (conv_id): the faults of its ``turns``, the cheapest repair, and a digest of the result."""
    inspected = materialize(conversation_repair.inspect_turns(turns), "inspected-turns")
    audits = materialize(conversation_repair.audit_conversations(inspected), "conversation-audits")
    line = F.struct("position", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = (conversation_repair.repaired_turns(inspected, audits).groupBy(F.col("conv_id").alias("_said"))
               .agg(F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(line)), lambda x: x.line), "\n"), 256).alias("digest")))
    found = audits.join(digests, F.col("conv_id").eqNullSafe(F.col("_said")), "left").withColumnRenamed("conv_id", "_audited")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (ids.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("_audited")), "left")
            .select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
