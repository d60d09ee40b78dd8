"""Chat training examples: one per assistant turn, with every earlier turn as context.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Inside roles
and texts a backslash is put into each ``<|`` (and one more into each ``<\\|``,
and so on), so no text can hold a control string and taking one backslash out
again gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Text in which no control string can occur."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_examples(turns: DataFrame) -> DataFrame:
    """Expand conversations (conv_id, turn, role, text) into training examples.

    Returns conv_id, example (from 1), formatted, loss_start and loss_chars:
    only the ``loss_chars`` code points after the first ``loss_start`` are
    trained on, which is the reply of that example's assistant turn.  A
    conversation that does not end with an assistant turn gets a last example
    that holds all its turns and trains on nothing, so no turn is lost.

    Turns are ordered by turn, then role and text; a null turn comes first and
    a null role or text counts as empty.  Repeated rows stay repeated turns.
    Rows with a null conv_id form one conversation.  Other columns are ignored.
    """
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    marked = ordered.select("conv_id", F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), escape(t["text"]).alias("text"))).alias("turns"))
    written = marked.select(
        "conv_id", "turns",
        F.transform("turns", lambda t: F.concat(
            F.lit(START), escape(t["role"]), F.lit(SEPARATOR), t["text"], F.lit(END))).alias("lines"),
        F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (i == F.size("turns")) | (
            F.element_at("turns", i)["role"] == "assistant")).alias("ends"))
    examples = written.select("conv_id", "turns", "lines", F.posexplode("ends").alias("n", "last"))
    reply = F.element_at("turns", F.col("last"))
    formatted = examples.select(
        "conv_id", (F.col("n") + 1).alias("example"),
        F.array_join(F.slice("lines", F.lit(1), F.col("last")), "").alias("formatted"),
        F.when(reply["role"] == "assistant", F.length(reply["text"])).otherwise(0).alias("loss_chars"))
    return formatted.select("conv_id", "example", "formatted",
                            (F.length("formatted") - len(END) - F.col("loss_chars")).alias("loss_start"),
                            "loss_chars")


def read_examples(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples.

    Returns conv_id, turns (role, text), replies (the trained texts in order)
    and formatted_chars, the code points of all the conversation's examples.
    """
    trained = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_chars"))
    by_conversation = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"),
        F.array_sort(F.collect_list(F.struct("example", unescape(trained).alias("reply"))))
        .alias("replies"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    lines = F.filter(F.split("longest", r"<\|im_end\|>"), lambda x: x != "")
    return by_conversation.select(
        "conv_id",
        F.transform(lines, lambda line: F.struct(
            unescape(F.substring_index(F.substring(line, len(START) + 1, 2**31 - 1), SEPARATOR, 1))
            .alias("role"),
            unescape(F.substring_index(line, SEPARATOR, -1)).alias("text"))).alias("turns"),
        F.transform("replies", lambda r: r["reply"]).alias("replies"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and return one digest row for each."""
    read = read_examples(format_examples(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("replies", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")
