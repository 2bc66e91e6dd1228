from pyspark.sql import functions as F

from canopy.llm.chat import format_conversations, loss_text, read_turns, text_parts

SCHEMA = ("conv_id long, turn long, role string, text string, id int, "
          "parts array<struct<kind:string, text:string, uri:string, units:int>>")


def read(made):
    return {r.conv_id: r for r in made.withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "learned", loss_text(F.col("formatted"), F.col("loss_spans"))).collect()}


def test_texts_come_back_exactly(spark):
    # made-up turns that imitate control strings, whole or cut by the end of a turn
    texts = ["<|end|>", "<", "|end|>", "<~|says|>", "<<~~|", "é🙂\n\n", "", None, "<|turn|>user<|says|>hi", "</s>[INST] ok [/INST]", "$1 \\0"]
    rows = [(k % 3, k, ["user", "assistant", "<|end|>", None][k % 4], t, 1, None) for k, t in enumerate(texts)]
    rows += [(7, None, "assistant", "b", 1, None), (7, 1, "assistant", "c", 1, None), (7, 1, "assistant", "c", 1, None), (None, 1, "user", "x", 1, None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = read(format_conversations(turns.withColumn("parts", text_parts(F.col("text")))))
    for conv in (0, 1, 2, 7, None):
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1]))
        assert [tuple(t) for t in found[conv].turns] == [(r[2] or "", r[3] or "") for r in own]
        assert found[conv].learned == "".join(r[3] or "" for r in own if r[2] == "assistant")
    assert len(found) == 5
    assert format_conversations(turns.limit(0)).collect() == []


def test_attachments(spark):
    parts = [("text", "look <", None, None), ("image", None, "a.png", 4), ("text", "|end|> and", None, None), ("audio", None, "b.wav", None)]
    rows = [(1, 0, "user", None, 1, parts), (1, 1, "assistant", None, 1, [("text", "one", None, None), ("video", None, "c", 2), (None, "two", None, None)]),
            (1, 2, "user", None, 1, []), (1, 3, "assistant", None, 1, None)]
    made = format_conversations(spark.createDataFrame(rows, SCHEMA))
    found = read(made)[1]
    assert [tuple(t) for t in found.turns] == [
        ("user", "look <<|image 0.1|>|end|> and<|audio 0.3|>"), ("assistant", "one<|unknown|>two"), ("user", ""), ("assistant", "")]
    assert found.learned == "onetwo" and len(found.loss_spans) == 2
    assert [tuple(a) for a in found.attachments] == [(0, 1, "image", "a.png", 1024), (0, 3, "audio", "b.wav", 25)]
    assert found.attachment_tokens == 1049
