"""Chat formatting: conversations to training text with a loss mask, and back.

A conversation is one string. Adjacent messages of one role share a turn:

    <|turn|>user<|text|>first message<|next|>second message<|end|>

A control string inside a role or message gets a backslash after its ``<``
(``<|end|>`` becomes ``<\\|end|>``, which itself would become
``<\\\\|end|>``), so the markers stay unambiguous and texts come back unchanged.
Everything is built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _pieces(text: Column, marker: str) -> Column:
    return F.split(text, marker.replace("|", r"\|"))


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``(conv_id, formatted, loss_spans)``.

    ``turns`` has ``(conv_id, turn, role, text)``; other columns are ignored.
    Messages go by turn, null turns first; equal turns go by role and text.
    Null roles and texts count as empty. ``loss_spans`` lists ``(start, length)``
    in code points of ``formatted``, from 0: the messages to learn from, those of
    ``learn_role``, without any marker. Null ``conv_id`` rows form one
    conversation. A conversation is one value of the result and must fit a row.
    """
    role, text = (escape(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    messages = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("m"))
    talks = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list("m")).alias("ms"))
    # What stands before each message: a new turn's header, or a mark between messages of one role.
    header = lambda r: F.concat(F.lit(TURN), r, F.lit(TEXT))
    lead = F.transform("ms", lambda m, i: F.when(i == 0, header(m["role"]))
                       .when(F.get("ms", i - 1)["role"] == m["role"], F.lit(NEXT))
                       .otherwise(F.concat(F.lit(END), header(m["role"]))))
    parts = talks.select("conv_id", F.zip_with("ms", lead, lambda m, b: F.struct(
        b.alias("lead"), m["text"].alias("text"), (m["role"] == escape(F.lit(learn_role))).alias("learn"))).alias("parts"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int,learn:boolean>>").alias("spans"))
    spans = F.aggregate("parts", start, lambda a, p: F.struct(
        (a["at"] + F.length(p["lead"]) + F.length(p["text"])).alias("at"),
        F.concat(a["spans"], F.array(F.struct(
            (a["at"] + F.length(p["lead"])).alias("start"), F.length(p["text"]).alias("length"), p["learn"].alias("learn")))).alias("spans"),
    ))["spans"]
    learned = F.transform(F.filter(spans, lambda s: s["learn"]), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length")))
    formatted = F.concat(F.array_join(F.transform("parts", lambda p: F.concat(p["lead"], p["text"])), ""), F.lit(END))
    return parts.select("conv_id", formatted.alias("formatted"), learned.alias("loss_spans"))


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Messages and learned text read back from formatted conversations.

    Returns ``(conv_id, messages, loss_text, formatted)``: ``messages`` is an
    array of ``(role, text)`` in order, and ``loss_text`` joins the unescaped
    texts under the loss mask.
    """
    turns = F.array_remove(_pieces(F.col("formatted"), END), "")
    halves = F.transform(turns, lambda t: _pieces(F.substring(t, len(TURN) + 1, 2**31 - 1), TEXT))
    messages = F.flatten(F.transform(halves, lambda h: F.transform(
        _pieces(h[1], NEXT), lambda x: F.struct(unescape(h[0]).alias("role"), unescape(x).alias("text")))))
    loss = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return formatted.select("conv_id", messages.alias("messages"), F.array_join(loss, "").alias("loss_text"), "formatted")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads them back and sums up what came back, one row per conversation.

    ``turns_sha256`` covers role, line feed, text, line feed per message;
    ``loss_sha256`` covers the learned text.
    """
    back = parse_conversations(format_conversations(turns))
    said = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("messages").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
