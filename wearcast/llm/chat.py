"""Training text for chat models from logs of conversation events.

Events are partitioned by conversation and turn, sorted, and folded into the messages
that were finally shown; the messages of a conversation are then rendered with turn
markers and a mask over the assistant's words. Control strings inside a text are escaped
reversibly, so a rendered conversation can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escape(text) -> Column:
    """Put a backslash into every ``<|``, one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id, turn, part, role, text`` of an event log.

    Events have ``conv_id``, ``turn``, ``seq``, ``event``, ``role`` and ``text``. In order of
    ``seq``, a ``message`` starts a message, a ``delta`` adds to it, and an ``edit`` or a
    ``regenerate`` replaces what it says so far. Several messages of one turn stay
    separate (``part`` 1, 2, ...), also if they are equal. Ties in ``seq`` are ordered by
    event, role and text. Null texts and roles count as empty; a turn that lacks its
    ``message`` event starts with its first event.
    """
    events = events.select(
        "conv_id", "turn", "seq", "event", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = F.when(F.col("event") == "message", 0).otherwise(1)
    so_far = Window.partitionBy("conv_id", "turn").orderBy("seq", order, "event", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    number = F.greatest(F.sum(F.when(F.col("event") == "message", 1).otherwise(0)).over(so_far), F.lit(1))
    version = F.sum(F.when(F.col("event").isin("edit", "regenerate"), 1).otherwise(0)).over(so_far)
    placed = events.select("*", number.alias("part"), version.alias("version"), F.count("*").over(so_far).alias("place"))
    pieces = F.array_sort(F.collect_list(F.struct("place", "version", "text")))
    return (
        placed.groupBy("conv_id", "turn", "part")
        .agg(F.min_by("role", F.when(F.col("role") != "", F.col("place"))).alias("role"), F.max("version").alias("last"), pieces.alias("pieces"))
        .select(
            "conv_id",
            "turn",
            "part",
            F.coalesce("role", F.lit("")).alias("role"),
            F.array_join(F.transform(F.filter("pieces", lambda p: p["version"] == F.col("last")), lambda p: p["text"]), "").alias("text"),
        )
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``text`` and ``loss_spans``.

    ``loss_spans`` are the stretches of ``text`` (start from 0 and length, in characters)
    that a model learns from: what the assistant says, without its markers. Null
    conv_ids form one conversation, null turns come first.
    """
    head = F.concat(F.lit(START), F.replace(escape("role"), F.lit("\n"), F.lit("<|n|>")), F.lit("\n"))
    turns = messages.select("conv_id", "turn", "part", "role", head.alias("head"), escape("text").alias("body"))
    before = Window.partitionBy("conv_id").orderBy("turn", "part").rowsBetween(Window.unboundedPreceding, -1)
    length = F.char_length("head") + F.char_length("body") + len(END)
    start = F.coalesce(F.sum(length).over(before), F.lit(0)) + F.char_length("head")
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct(F.col("start"), F.char_length("body").cast("long").alias("length")))
    placed = turns.withColumn("start", start)
    parts = F.array_sort(F.collect_list(F.struct("start", F.concat("head", "body", F.lit(END)).alias("text"))))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"),
    )


def read_turns(text) -> Column:
    """The turns of a rendered conversation: an array of ``role`` and ``text``."""
    turns = F.split(text, F.lit(END.replace("|", r"\|")))
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda turn: F.struct(
            unescape(F.replace(F.substring_index(F.substr(turn, F.lit(len(START) + 1)), "\n", 1), F.lit("<|n|>"), F.lit("\n"))).alias("role"),
            unescape(F.substr(turn, F.instr(turn, "\n") + 1)).alias("text"),
        ),
    )


def read_learned(text, spans) -> Column:
    """What a rendered conversation teaches: the text under its loss mask, unescaped."""
    said = F.transform(spans, lambda s: unescape(F.substr(F.col(text), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return F.array_join(said, "")
