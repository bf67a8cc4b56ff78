"""Chat formatting: conversations with typed content parts as one marked-up training string.

A visitor over each message's parts writes text as it is (control strings
escaped) and every attachment as a placeholder in reading order, and records
the attachment's reference and the number of tokens the placeholder stands for.
Everything is built-in column expressions; a conversation is shuffled once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
# What follows "<" or "[" in a control string of this template or of other common ones.
_CONTROL = r"/?(?:s|SYS)>|/?INST\]|\|\w+\|>"
# Tokens that one unit of an attachment takes: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
PART_SCHEMA = "array<struct<kind:string,text:string,ref:string,units:int>>"


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string; other text is unchanged.

    A control string that already holds backslashes there gets one more, so
    :func:`unescape` restores any text exactly.
    """
    return F.regexp_replace(text, rf"([<\[])(?=\\*(?:{_CONTROL}))", r"$1\\")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*(?:{_CONTROL}))", "$1")


def text_part(text: Column) -> Column:
    """A message body of one text part; null text is empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("units")))


def _visit_text(parts: Column) -> Column:
    """The text of a message: escaped text, and for each attachment the placeholder of its kind.

    Neighbouring text parts are joined before they are escaped, since a control
    string may be spread over several of them.
    """
    def visit(state: Column, part: Column) -> Column:
        kind = F.coalesce(part["kind"], F.lit("text"))
        is_text = kind == "text"
        placeholder = F.concat(F.lit("<|"), F.regexp_replace(kind, r"\W", "_"), F.lit("|>"))
        return F.struct(
            F.when(is_text, state["done"]).otherwise(F.concat(state["done"], escape(state["open"]), placeholder)).alias("done"),
            F.when(is_text, F.concat(state["open"], F.coalesce(part["text"], F.lit("")))).otherwise("").alias("open"))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(parts, start, visit, lambda state: F.concat(state["done"], escape(state["open"])))


def _visit_attachment(part: Column, tokens_per_unit: Mapping[str, int]) -> Column:
    rate = F.lit(1)
    for kind, tokens in tokens_per_unit.items():
        rate = F.when(part["kind"] == kind, F.lit(tokens)).otherwise(rate)
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"),
                    (rate * F.coalesce(part["units"], F.lit(1))).cast("long").alias("tokens"))


def format_chats(messages: DataFrame, loss_roles: Sequence[str] = ("assistant",),
                 tokens_per_unit: Mapping[str, int] = TOKENS_PER_UNIT) -> DataFrame:
    """One row per conversation: its formatted text, loss spans and attachments.

    ``messages`` has conv_id, turn, role and parts (``PART_SCHEMA``); other
    columns are ignored. Turns are put in order of turn, then role and content,
    so repeated or tied rows give the same text in every run; a null turn comes
    first, null roles, parts and texts are empty, and an unknown kind of part
    counts one token per unit. Rows with a null conv_id form one conversation.

    Result: conv_id, formatted, loss_spans (1-based start and length, in
    characters of ``formatted``, of each body the loss covers), attachments
    (kind, ref, tokens, in reading order) and attachment_tokens.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(PART_SCHEMA))
    role = F.coalesce(F.col("role"), F.lit(""))
    turns = messages.select(
        "conv_id", "turn", role.alias("role"),
        F.concat(F.lit(TURN), escape(role), F.lit(BODY)).alias("head"),
        _visit_text(parts).alias("body"),
        F.transform(F.filter(parts, lambda p: p["kind"] != "text"),
                    lambda p: _visit_attachment(p, tokens_per_unit)).alias("attachments"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body", "attachments")
    size = F.char_length("head") + F.char_length("body") + len(END)
    placed = turns.select(
        "*", F.row_number().over(order).alias("position"),
        (F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size
         + F.char_length("head") + 1).alias("start"))
    turn = F.struct("position", F.concat("head", "body", F.lit(END)).alias("text"),
                    F.when(F.col("role").isin(*loss_roles), F.struct(
                        F.col("start").cast("long").alias("start"),
                        F.char_length("body").cast("long").alias("length"))).alias("span"),
                    "attachments")
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    attachments = F.flatten("turns.attachments")
    return whole.select(
        "conv_id", F.array_join("turns.text", "").alias("formatted"),
        F.array_compact("turns.span").alias("loss_spans"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), escapes undone."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(TURN) + 1)), BODY, 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, BODY) + len(BODY))).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, escapes undone."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substr(formatted, s["start"].cast("int"), s["length"].cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations and read each result back as counts and digests.

    Returns conv_id, n_turns, turns_sha256 (over role, newline, text, newline of
    each turn), loss_chars, loss_sha256 and formatted_chars, followed by the
    formatted text's own columns.
    """
    chats = format_chats(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = chats.select("*", parse_turns(F.col("formatted")).alias("turns"),
                        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "formatted", "loss_spans", "attachment_tokens")
