"""Chat transcripts as training text, proved by parsing them back.

The grammar: a conversation is a row of turns, each
``<|im_start|>role\\ntext<|im_end|>\\n``. A text may itself hold such control
strings. So every rendering is parsed again and compared with its source, and
turns that do not come back are escaped until the two are identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.tables import let

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|newline|>"
CONTROL = r"<\|[A-Za-z0-9_]*\|>"


def escape(text: Column) -> Column:
    r"""One backslash more between ``<`` and ``|``: ``<|`` becomes ``<\|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def render_turn(role: Column, text: Column, escaped: Column) -> Column:
    """One turn as text; an escaped role has no line break of its own."""
    name = F.when(escaped, F.replace(escape(role), F.lit("\n"), F.lit(LINE))).otherwise(role)
    return F.concat(F.lit(START), name, F.lit("\n"), F.when(escaped, escape(text)).otherwise(text), F.lit(END + "\n"))


def parse(rendered: Column) -> Column:
    """The turns of a rendered conversation as ``(role, text)`` structs. A
    piece that breaks the grammar gives a null turn."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substr(piece, F.char_length(role) + 2, F.char_length(piece) - F.char_length(role) - len(END) - 2)
        closed = F.endswith(piece, F.lit(END + "\n")) & ~body.rlike(CONTROL) & (F.char_length(piece) > F.char_length(role) + len(END) + 1)
        return F.when(closed, F.struct(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescape(body).alias("text")))

    pieces = F.split(rendered, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def round_trip(turns: Column) -> Column:
    """The conversation's turns as rendered strings whose concatenation
    parses back to exactly ``turns``.

    First nothing is escaped; then the turns that do not parse back on their
    own; then all. A text that no form brings back stops the job.
    """
    none, every = F.lit(False), F.lit(True)
    alone = lambda t: ~F.array(t).eqNullSafe(parse(render_turn(t["role"], t["text"], none)))

    def attempt(escaped) -> Column:
        return F.transform(turns, lambda t: render_turn(t["role"], t["text"], escaped(t)))

    attempts = [attempt(lambda t: none), attempt(alone), attempt(lambda t: every)]
    checked = [let(a, lambda r: F.when(turns.eqNullSafe(parse(F.array_join(r, ""))), r)) for a in attempts]
    return F.coalesce(*checked, F.raise_error(F.lit("a conversation cannot be rendered reversibly")).cast("array<string>"))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text", trained: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, loss)``: each conversation as one text, and the
    spans ``(start, length)`` in characters of the texts to train on.

    Turns are ordered by number, then role and text; null turn numbers come
    first; null roles and texts are empty; repeated rows are repeated turns.
    A conversation is one row of the result, so it is gathered in one task.
    """
    row = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                   F.coalesce(text_col, F.lit("")).alias("text"))
    whole = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("t"))
    whole = whole.select("conv_id", F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("t"))

    def finished(t: Column) -> Column:
        def spans(r: Column) -> Column:
            ends = F.aggregate(r, F.array(F.lit(0)), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + F.char_length(x))))
            head = lambda x: F.char_length(F.substring_index(x, "\n", 1)) + 1
            span = lambda x, i: F.struct((F.get(ends, i) + head(x)).alias("start"),
                                         (F.char_length(x) - head(x) - len(END) - 1).alias("length"), F.get(t, i)["role"].alias("role"))
            return F.struct(F.array_join(r, "").alias("formatted"), F.transform(
                F.filter(F.transform(r, span), lambda s: s["role"] == trained),
                lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))).alias("loss"))
        return let(round_trip(t), spans)

    return whole.select("conv_id", let(F.col("t"), finished).alias("f")).select("conv_id", "f.formatted", "f.loss")


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, read from the formatted text."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")
