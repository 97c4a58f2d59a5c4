r"""Chat conversations as training text that can be read back exactly.

A turn is written as ``<|im_start|>ROLE``, a line break, the text and ``<|im_end|>`` with a
line break.  Text is left as it is wherever the parser recovers it; where it does not (the
text holds a control string, or looks escaped already), a backslash goes between ``<`` and
``|``, and one backslash is taken away there on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_START_RE, _END_RE = r"<\|im_start\|>", r"<\|im_end\|>"
TURN = "array<struct<role:string,text:string>>"


def _escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role must stay on its line, so line breaks are percent-coded, as is the percent sign."""
    return _escape_text(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(_unescape_text(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def render(role: Column, text: Column) -> Column:
    """One turn in the template."""
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse(formatted: Column) -> Column:
    """Turns (role, text) of a formatted text: a role runs to the first line break behind its
    start mark, its text from there to the next end mark."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.split(F.substr(part, F.char_length(role) + 2), _END_RE, 2)[0]
        return F.struct(_unescape_role(role).alias("role"), _unescape_text(text).alias("text"))

    parts = F.split(formatted, _START_RE)
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans) for rows of conv_id, turn, role and text.

    Turns are ordered by ``turn``, equal numbers by role and text; repeated rows are turns
    of their own.  A NULL role or text is an empty one.  ``loss_spans`` are the places
    (first code point from 1, length) of the assistant's texts in ``formatted``.  A
    conversation becomes one value, so it must fit in a row.
    """
    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = F.array(F.struct("role", "text")).cast(TURN)
    safe = parse(render(F.col("role"), F.col("text"))).cast(TURN) == source
    marked = plain.withColumns({"safe_role": F.when(safe, F.col("role")).otherwise(_escape_role(F.col("role"))),
                                "safe_text": F.when(safe, F.col("text")).otherwise(_escape_text(F.col("text")))})
    written = marked.withColumn("piece", render(F.col("safe_role"), F.col("safe_text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = written.select(
        "conv_id", "piece", F.row_number().over(order).alias("n"),
        F.when(F.col("role") == "assistant", F.struct(
            (F.sum(F.char_length("piece")).over(so_far) - F.char_length("safe_text") - len(END)).cast("int").alias("start"),
            F.char_length("safe_text").alias("length"))).alias("span"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("n", "piece", "span"))).alias("turns"))
    return whole.select("conv_id", F.array_join("turns.piece", "").alias("formatted"), F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when read back: turns, their digest, and the text under the loss mask."""
    read = formatted.select(
        "conv_id", F.char_length("formatted").alias("formatted_chars"), parse(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: _unescape_text(F.substr("formatted", s["start"], s["length"]))), "").alias("learnt"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), F.col("formatted_chars").cast("long").alias("formatted_chars"))
