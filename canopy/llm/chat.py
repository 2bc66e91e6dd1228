"""Chat conversations as single training strings, with placeholders for attachments and a loss mask.

A turn is written ``<|turn|>role<|says|>content<|end|>``.  Content is a list of
typed parts.  Text has a ``~`` put after every ``<``, so it can never contain or
complete a control string, and taking the ``~`` away restores it exactly.  Other
parts become placeholders such as ``<|image 2.0|>`` (turn 2, part 0).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
PART = "struct<kind:string, text:string, uri:string, units:int>"
#: Tokens that one unit of an attachment takes: an image tile, a second of audio, a document page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 700}


def escape(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<"), F.lit("<~"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<~"), F.lit("<"))


def _visit(part: Column, text: Callable[[], Column], attachment: Callable[[str], Column], other: Column) -> Column:
    """Dispatch on the kind of a part; a part without a kind is text."""
    result = F.when(F.coalesce(part.kind, F.lit("text")) == "text", text())
    for kind in UNIT_TOKENS:
        result = result.when(part.kind == kind, attachment(kind))
    return result.otherwise(other)


def text_parts(text: Column) -> Column:
    """A plain text as a content list of one part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("uri"),
                            F.lit(None).cast("int").alias("units")))


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", parts_column: str = "parts") -> DataFrame:
    """One row per conversation: ``id_column``, ``formatted``, ``loss_spans``, ``attachments`` and ``attachment_tokens``.

    ``loss_spans`` gives (start, length) in characters of every assistant text,
    in order.  ``attachments`` lists (turn, part, kind, uri, tokens) in order of
    their placeholders.  Turns are sorted by turn, role and content, nulls first;
    repeated rows stay.  A null role or text is empty, a turn without parts has
    no content, and parts of an unknown kind leave an empty ``<|unknown|>`` mark.
    Rows with a null id form one conversation.
    """
    rows = turns.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"), F.col(role_column).alias("role"),
                        F.col(parts_column).cast(f"array<{PART}>").alias("parts"))
    by_turn = Window.partitionBy("id").orderBy("turn", "role", "parts")
    by_part = Window.partitionBy("id").orderBy("place", "at")
    placed = (rows.withColumn("place", F.row_number().over(by_turn) - 1)
              .select("id", "place", "role", F.size("parts").alias("count"), F.posexplode_outer("parts").alias("at", "part")))
    part = F.col("part")
    reference = F.concat(F.col("place"), F.lit("."), F.col("at"))
    body = F.when(part.isNull(), "").otherwise(_visit(
        part, lambda: escape(part.text), lambda kind: F.concat(F.lit(f"<|{kind} "), reference, F.lit("|>")), F.lit("<|unknown|>")))
    tokens = _visit(part, lambda: F.lit(0), lambda kind: F.coalesce(part.units, F.lit(1)) * UNIT_TOKENS[kind], F.lit(0))
    opening = F.when(F.coalesce("at", F.lit(0)) == 0, F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))).otherwise("")
    closing = F.when(F.coalesce(F.col("at") + 1 >= F.col("count"), F.lit(True)), END).otherwise("")
    pieces = (placed.withColumn("opening", opening).withColumn("body", body)
              .withColumn("piece", F.concat("opening", "body", closing)).withColumn("tokens", F.coalesce(tokens, F.lit(0)))
              .withColumn("start", F.sum(F.length("piece").cast("long")).over(by_part) - F.length("piece") + F.length("opening"))
              .withColumn("learned", (F.col("role") == "assistant") & part.isNotNull() & (F.coalesce(part.kind, F.lit("text")) == "text")))
    own = F.struct(F.col("place").alias("turn"), F.col("at").alias("part"), part.kind.alias("kind"), part.uri.alias("uri"), "tokens")
    ordered = pieces.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("place", "at", "piece"))).alias("pieces"),
        F.sort_array(F.collect_list(F.when(F.col("learned"), F.struct("start", F.length("body").cast("long").alias("length"))))).alias("loss_spans"),
        F.sort_array(F.collect_list(F.when(part.kind.isin(*UNIT_TOKENS), own))).alias("attachments"),
        F.sum("tokens").alias("attachment_tokens"))
    return ordered.select(F.col("id").alias(id_column), F.array_join("pieces.piece", "").alias("formatted"),
                          "loss_spans", "attachments", "attachment_tokens")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text), text with placeholders where attachments were."""
    turns = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(TURN) + 1)), SAYS, 1)).alias("role"),
        unescape(F.substring_index(t, SAYS, -1)).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substr(formatted, (s.start + 1).cast("int"), s.length.cast("int")))), "")
