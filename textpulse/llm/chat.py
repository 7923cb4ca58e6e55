"""Chat formatting with Spark expressions only: turns become one training string per conversation.

Template: ``<|turn ROLE|>text<|end|>``.  Adjacent turns of one role share a
block, where ``<|more ROLE|>`` stands between them.  Inside texts and roles
the control strings are escaped with backslashes, so no text can open or close
a turn, and :func:`read_chats` gets the turns back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescape(text: Column) -> Column:
    """The text before escaping."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments``.

    ``segments`` is the string cut into array<struct<text, loss>>; ``loss``
    marks exactly the (escaped) texts of role ``learn_from``, without markers.
    Turns are ordered by number, NULL first; equal numbers by role, then text;
    repeated rows are repeated turns.  A NULL role or text is empty, rows with
    a NULL conversation form one conversation, other columns are ignored, and
    an empty table gives no rows.  A conversation is one output row, so its
    turns meet in one task.
    """
    rows = turns.select(F.col(conversation).alias("conv"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).alias("row"))
    sorted_rows = rows.groupBy("conv").agg(F.array_sort(F.collect_list("row")).alias("rows"))

    def pieces(row: Column, i: Column) -> Column:
        joined, goes_on = (F.coalesce(F.get("rows", j)["role"] == row["role"], F.lit(False)) for j in (i - 1, i + 1))
        marker = F.concat(F.when(joined, "<|more ").otherwise("<|turn "), _escape_role(row["role"]), F.lit("|>"))
        return F.array(_segment(marker, F.lit(False)), _segment(_escape(row["text"]), row["role"] == learn_from),
                       _segment(F.when(goes_on, "").otherwise("<|end|>"), F.lit(False)))

    cut = sorted_rows.select("conv", F.filter(F.flatten(F.transform("rows", pieces)),
                                              lambda s: s["text"] != "").alias("segments"))
    return cut.select(F.col("conv").alias(conversation), F.array_join("segments.text", "").alias("formatted"), "segments")


def read_chats(formatted: Column) -> Column:
    """The turns of a formatted conversation, as array<struct<role, text>>."""
    parts = F.filter(F.split(formatted, r"<\|", -1), lambda p: ~p.isin("", "end|>"))
    part = r"(?s)^(?:turn|more) ((?:[^\\|]|\\.)*+)\|>(.*)$"
    return F.transform(parts, lambda p: F.struct(unescape(F.regexp_extract(p, part, 1)).alias("role"),
                                                 unescape(F.regexp_extract(p, part, 2)).alias("text")))


def chat_digest(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and describe each conversation as read back from its string.

    Columns: conv_id, n_turns, turns_sha256 (of role, line feed, text, line
    feed per turn), loss_chars and loss_sha256 (of the text to learn from),
    formatted_chars.
    """
    chats = format_chats(turns).withColumn("turns", read_chats(F.col("formatted"))).withColumn(
        "loss", F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"))
