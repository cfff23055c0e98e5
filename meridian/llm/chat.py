"""Chat formatting with Spark expressions only.

A conversation's turns are collected, sorted and written as

    <|im_start|>role
    text<|im_end|>

Adjacent turns of one role share a block, their texts set apart by ``<|im_sep|>``.
``loss_spans`` are the code-point ranges of the assistant texts, one for each turn,
so control strings never fall under the loss mask.  Inside texts and roles a ``<``
and ``|`` that would open a control string get a backslash between them, and those
already parted by backslashes one more, which reads back exactly.

Null roles and texts count as empty.  Turns are ordered by number, then role, then
text, null numbers first, so ties and repeated rows have one result; each row is one
turn.  Rows with a null conversation id form one conversation.  Other columns are
not carried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, NEWLINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|im_nl|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _split(text: Column, control: str) -> Column:
    return F.split(text, control.replace("|", r"\|"), -1)


def format_conversations(rows: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """``conv_id, formatted, loss_spans`` from one row per turn: ``conv_id, turn, role, text``."""
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def written(t: Column, i: Column) -> Column:
        opening = F.concat(F.lit(START), F.replace(escape(t.role), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n"))
        before = (F.when(i == 0, opening).when(F.get("turns", i - 1).role == t.role, F.lit(SEPARATOR))
                  .otherwise(F.concat(F.lit(f"{END}\n"), opening)))
        return F.struct(before.alias("control"), escape(t.text).alias("text"), (t.role == trained_role).alias("trained"))

    def advance(done: Column, part: Column) -> Column:
        start = done.at + F.length(part.control)
        end = start + F.length(part.text)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part.trained, F.concat(done.spans, span)).otherwise(done.spans)
                        .alias("spans"))

    parts = turns.select("conv_id", F.transform("turns", written).alias("parts"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    body = F.array_join(F.transform("parts", lambda p: F.concat(p.control, p.text)), "")
    return parts.select("conv_id", F.concat(body, F.lit(f"{END}\n")).alias("formatted"),
                        F.aggregate("parts", nothing, advance, lambda done: done.spans).alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (role and text) and ``loss_texts``, parsed from the formatted string alone."""

    def block_turns(block: Column) -> Column:
        header = F.substring_index(block, "\n", 1)
        role = unescape(F.replace(header, F.lit(NEWLINE), F.lit("\n")))
        body = F.substr(block, F.length(header) + 2, F.length(block) - F.length(header) - 2 - len(END))
        return F.transform(_split(body, SEPARATOR), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.filter(_split(F.col("formatted"), START), lambda b: b != "")
    under_mask = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s.start + 1, s.end - s.start)))
    return formatted.withColumns({"turns": F.flatten(F.transform(blocks, block_turns)), "loss_texts": under_mask})


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and digest what reads back, so that any loss on the way would show."""
    told = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    loss = F.array_join("loss_texts", "")
    return read_back(format_conversations(rows)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
