"""Format conversations as training windows of bounded length.

Every turn becomes ``<s>role\\ntext</s>``. Control strings inside texts are broken up by
a backslash and backslashes are doubled, which ``unescape`` reverses, so only the
template itself marks turns. Running sums of the turns' tokens cut a conversation
into windows between turns. They are summed within parts of a conversation and then
over the parts, so one very long conversation is shared among many tasks. Each window begins with the conversation's system turn,
if it opens with one, and repeats the turns that start within the last ``history``
tokens before its own. The loss mask covers the texts of the assistant's own turns,
not those of repeated ones, so each is learnt once.

A turn is never cut: it belongs to the window in which it starts, and the last one of a
window, or of its history, may pass the budget. Tokens are estimated at four
characters each. Null texts and roles count as empty, and line breaks in a role are
escaped. Turns are taken in order of ``turn``, null first, and equal ones by role and
text; repeated rows are turns of their own. Rows without a ``conv_id`` form one
conversation. Everything runs as Spark expressions, without Python in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 512
PART = 1024  # turn numbers that are summed together; a long conversation is many parts
LEARNT = "assistant"
_START, _END = "<s>", "</s>"
_CONTROL = r"([<\[])(?=/?s>|<?/?SYS>>|/?INST\])"  # before <s>, </s>, <<SYS>>, <</SYS>>, [INST] and [/INST]


def escape(text: Column) -> Column:
    """Break up control strings, reversibly."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\")


def _heading(role: Column) -> Column:
    """An escaped role, whose line breaks follow a backslash; the first other one ends it."""
    return F.regexp_replace(escape(role), "([\r\n])", r"\\$1")


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _before_parts(turns: DataFrame) -> DataFrame:
    """What comes before each part of a conversation, and the conversation's first and last turn."""
    parts = turns.groupBy("part").agg(
        F.count("*").alias("turns"),
        F.sum("tokens").alias("tokens"),
        F.min_by(F.struct("role", "tokens"), "place").alias("first"),
        F.max_by("tokens", "place").alias("last_tokens"),
    )
    in_order = Window.partitionBy("part.conv_id").orderBy("part.part")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return parts.select(
        "part",
        F.coalesce(F.sum("turns").over(before), F.lit(0)).alias("turns_before"),
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("tokens_before"),
        F.sum("tokens").over(whole).alias("all_tokens"),
        F.first("first").over(whole).alias("first"),
        F.last("last_tokens").over(whole).alias("last_tokens"),
    )


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per training window of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Columns: ``conv_id``, ``window``, the formatted ``text``, ``loss``, the character
    spans (``start`` from 0, ``length``) to learn, and ``repeated``, the number of turns
    at the window's start that an earlier window holds already.
    """
    part = F.struct("conv_id", F.floor(F.col("turn") / PART).alias("part"))  # as a struct, null ids are equal
    in_part = Window.partitionBy("part").orderBy("turn", "role", "text")
    turns = conversations.select("conv_id", "turn", "role", "text", part.alias("part")).select(
        "conv_id",
        "part",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.row_number().over(in_part).alias("place"),
    )
    turns = turns.withColumn("tokens", F.ceil((F.length("role") + F.length("text")) / 4) + 2)
    turns = turns.join(_before_parts(turns), "part")
    so_far = F.sum("tokens").over(Window.partitionBy("part").orderBy("place"))
    opening = F.when(F.col("first.role") == "system", F.col("first.tokens")).otherwise(0)
    turns = turns.select(
        "conv_id", "role", "text",
        (F.col("turns_before") + F.col("place")).alias("n"),
        (F.col("tokens_before") + so_far - F.col("tokens") - opening).alias("start"),
        (F.col("all_tokens") - F.col("last_tokens") - opening).alias("last_start"),
        F.greatest(budget - history - opening, F.lit(budget // 4)).alias("room"),
    ).withColumn("opens", (F.col("n") == 1) & (F.col("role") == "system"))
    # An opening turn takes no room of its own, so the turn after it starts at 0 too.
    turns = turns.withColumn("start", F.greatest("start", F.lit(0))).withColumn("last_start", F.greatest("last_start", F.lit(0)))
    turns = turns.withColumn("own", F.floor(F.col("start") / F.col("room")))
    turns = turns.withColumn("last", F.floor(F.col("last_start") / F.col("room")))
    # The opening turn goes to every window; others to the later ones that begin soon after they start.
    near = F.least("last", F.floor((F.col("start") + history) / F.col("room")))
    until = F.when(F.col("opens"), F.col("last")).otherwise(near)
    turns = turns.withColumn("window", F.explode(F.sequence("own", until)))

    shown = F.concat(F.lit(_START), _heading(F.col("role")), F.lit("\n"), escape(F.col("text")), F.lit(_END))
    before = Window.partitionBy("conv_id", "window").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    length = F.length(escape(F.col("text")))
    placed = turns.withColumn("shown", shown).withColumn("at", F.coalesce(F.sum(F.length("shown")).over(before), F.lit(0)))
    begin = F.col("at") + F.length("shown") - length - len(_END)
    learnt = (F.col("own") == F.col("window")) & (F.col("role") == LEARNT)
    parts = F.array_sort(F.collect_list(F.struct("n", "shown")))
    spans = F.array_sort(F.collect_list(F.when(learnt, F.struct(begin.alias("start"), length.alias("length")))))
    repeated = F.count_if(F.col("own") < F.col("window"))
    return (
        placed.groupBy("conv_id", "window")
        .agg(parts.alias("parts"), spans.alias("loss"), repeated.alias("repeated"))
        .where(F.size("parts") > F.col("repeated"))  # else a long turn has taken the window's place
        .select("conv_id", "window", F.array_join("parts.shown", "").alias("text"), "loss", "repeated")
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """One row per conversation, read back from its windows: what they hold and what they teach.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` over role, line break, text, line
    break of each turn, ``loss_chars`` and ``loss_sha256`` of all text under the mask, and
    ``formatted_chars``.
    """
    marked = F.split("text", _END, -1)
    new = F.slice(marked, F.col("repeated").cast("int") + 1, F.greatest(F.size(marked) - 1 - F.col("repeated"), F.lit(0)).cast("int"))
    turns = F.transform(new, lambda turn: F.concat(unescape(F.substring(turn, len(_START) + 1, 2**31 - 1)), F.lit("\n")))
    learnt = F.transform("loss", lambda span: unescape(F.substring(F.col("text"), span.start.cast("int") + 1, span.length)))
    read = windows.select(
        "conv_id", "window", F.length("text").alias("chars"), F.size(new).alias("turns"),
        F.array_join(turns, "").alias("said"), F.array_join(learnt, "").alias("learnt"),
    )
    in_order = F.array_sort(F.collect_list(F.struct("window", "said", "learnt")))
    whole = read.groupBy("conv_id").agg(
        F.sum("turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"), in_order.alias("parts")
    )
    said, taught = (F.array_join(F.col("parts")[name], "") for name in ("said", "learnt"))
    return whole.select(
        "conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length(taught).cast("long").alias("loss_chars"),
        F.sha2(taught, 256).alias("loss_sha256"), "formatted_chars",
    )
