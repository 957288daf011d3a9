"""Chat formatting: conversations as windows of text that fit a model's context.

How many tokens come before each turn decides which turns make a window, so windows begin and end
with whole turns.  Every window repeats the conversation's system turn and as many of the latest
earlier turns as fit.  A model learns from each answer once: the loss mask covers the texts of
assistant turns only, and not where they are repeated.

A turn is written as ``<turn>role``, a line break, its text, a line break and ``</turn>``.  If a
text contains one of these marks, a backslash is put before it and before any backslashes that
precede it; :func:`read_turns` takes it away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.frames import checkpointed

BEGIN, END = "<turn>", "\n</turn>\n"
# Tokens that the marks and the role of a turn take.
MARKS = 4
_PIECES = r"\p{L}{1,4}|\p{N}{1,3}|[^\s\p{L}\p{N}]"


def estimated_tokens(text: Column) -> Column:
    """About as many tokens as vocabularies of common size need: one for up to four letters, three
    digits or one other sign."""
    return F.regexp_count(text, F.lit(_PIECES))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<!\\)(\\*+</?turn>)", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<!\\)\\(\\*+</?turn>)", "$1")


def _placed(turns: DataFrame) -> DataFrame:
    """Add ``start``: the tokens of all earlier turns of the conversation.

    Turns are sorted over all tasks, however long a conversation is.  Each task adds up its own,
    and what its conversations have before it follows from the sums of the tasks.
    """
    rows = checkpointed(turns.repartitionByRange("conv", "turn").sortWithinPartitions("conv", "turn").withColumn(
        "row", F.monotonically_increasing_id())).withColumn("task", F.shiftright("row", 33))
    sums = rows.groupBy(F.col("task").alias("t"), F.col("conv").alias("c")).agg(F.sum("tokens").alias("sum"))
    before = Window.partitionBy("c").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("t", "c", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("offset"))
    here = Window.partitionBy("task", "conv").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("here", F.coalesce(F.sum("tokens").over(here), F.lit(0)))
            .join(offsets, (F.col("task") == F.col("t")) & F.col("conv").eqNullSafe(F.col("c")))
            .select("conv", "turn", "tokens", "system", (F.col("offset") + F.col("here")).alias("start")))


def _plan(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """conv, turn, window and kind: 0 the system turn repeated, 1 other turns repeated, 2 new turns.

    Turns that end within the same stretch of half the room for new turns make a window, so even
    with the part of its first turn before the stretch it has room.  A turn longer than a stretch
    is a window by itself.
    """
    first = turns.where("system").groupBy(F.col("conv").alias("s_conv")).agg(
        F.min(F.struct("start", "turn", "tokens")).alias("head"))
    known = turns.join(first, F.col("conv").eqNullSafe(F.col("s_conv")), "left").withColumn(
        "taken", F.coalesce("head.tokens", F.lit(0)))
    stretch = F.greatest(F.lit(1), F.floor((budget - history - F.col("taken")) / 2))
    end = F.col("start") + F.col("tokens")
    new = known.withColumn("window", F.when(F.col("tokens") > stretch, F.col("start")).otherwise(
        (F.ceil(end / stretch) - 1) * stretch))
    windows = new.groupBy("conv", "window").agg(
        F.min("start").alias("begin"), F.sum("tokens").alias("new"), F.first("head").alias("head"), F.first("taken").alias("taken"))
    system = windows.where("begin > head.start").select("conv", F.col("head.turn").alias("turn"), "window", F.lit(0).alias("kind"))
    plan = system.unionAll(new.select("conv", "turn", "window", F.lit(2)))
    if history < 1:
        return plan
    # Windows meet the earlier turns that may fit in stretches of the conversation as long as the history.
    back = F.greatest(F.lit(0), F.least(F.lit(history), budget - F.col("taken") - F.col("new")))
    wanted = windows.withColumn("from", F.greatest(F.lit(0), F.col("begin") - back)).where("from < begin").select(
        F.col("conv").alias("w_conv"), "window", "from", "begin",
        F.explode(F.sequence(F.floor(F.col("from") / history), F.floor((F.col("begin") - 1) / history))).alias("w_part"))
    earlier = known.where(F.col("head").isNull() | (F.col("start") != F.col("head.start"))).select(
        "conv", "turn", "start", F.floor(F.col("start") / history).alias("part"))
    repeated = earlier.join(wanted, F.col("conv").eqNullSafe(F.col("w_conv")) & (F.col("part") == F.col("w_part"))
                            & (F.col("start") >= F.col("from")) & (F.col("start") < F.col("begin")))
    return plan.unionAll(repeated.select("conv", "turn", "window", F.lit(1)))


def format_conversations(conversations: DataFrame, budget: int = 4096, history: int = 1024,
                         tokens: Column | None = None) -> DataFrame:
    """Windows of at most ``budget`` tokens, up to ``history`` of which repeat earlier turns.

    Returns conv_id, window (rises along the conversation), n_repeated (how many turns at its
    start are repeated), text, and loss: the stretches of the text, as characters from ``start``
    to before ``end``, to learn from.  ``tokens`` counts those of a row's text; by default they are
    estimated.  Turns are never cut: one longer than the budget makes a longer window.

    Rows with the same conv_id and turn are messages of one turn, in the order of role and text;
    repeated rows are repeated messages.  A null text is empty, a null role has no name, and a
    null conv_id or turn is a value like any other, the first of all.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    role = F.coalesce(F.col("role"), F.lit(""))
    rows = conversations.select(F.col("conv_id").alias("conv"), "turn", role.alias("role"), text.alias("text"),
                                ((estimated_tokens(text) if tokens is None else tokens) + MARKS).cast("long").alias("tokens"))
    turns = rows.groupBy("conv", "turn").agg(F.sum("tokens").alias("tokens"), F.max(F.col("role") == "system").alias("system"))
    plan = _plan(_placed(turns), budget, history).select(F.col("conv").alias("p_conv"), F.col("turn").alias("p_turn"), "window", "kind")
    dealt = rows.drop("tokens").join(plan, F.col("conv").eqNullSafe(F.col("p_conv")) & F.col("turn").eqNullSafe(F.col("p_turn"))).where(
        "kind > 0 or role = 'system'")
    written = dealt.withColumns({"start": F.concat(F.lit(BEGIN), F.url_encode("role"), F.lit("\n")), "text": escape(F.col("text"))})
    found = written.groupBy("conv", "window").agg(
        F.sort_array(F.collect_list(F.struct("kind", "turn", "role", "text", "start"))).alias("turns"))

    def place(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(turn["start"])
        end = begin + F.length(turn["text"])
        learnt = (turn["kind"] == 2) & (turn["role"] == "assistant")
        return F.struct((end + len(END)).alias("at"), F.when(
            learnt, F.concat(done["loss"], F.array(F.struct(begin.alias("start"), end.alias("end"))))).otherwise(done["loss"]).alias("loss"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    return found.select(
        F.col("conv").alias("conv_id"), "window", F.size(F.filter("turns", lambda t: t["kind"] < 2)).alias("n_repeated"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["start"], t["text"], F.lit(END))), "").alias("text"),
        F.aggregate("turns", nothing, place)["loss"].alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns of a window's text, as an array of role and text."""
    def turn(part: Column) -> Column:
        line = F.substring_index(part, "\n", 1)
        return F.struct(F.url_decode(F.substr(line, F.lit(len(BEGIN) + 1))).alias("role"),
                        unescape(F.substr(part, F.length(line) + 2)).alias("text"))

    parts = F.split(text, END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def learnt_texts(text: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before they were formatted."""
    return F.transform(loss, lambda s: unescape(F.substr(text, s["start"] + 1, s["end"] - s["start"])))


def digests(windows: DataFrame) -> DataFrame:
    """What each conversation says, read back from its windows.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text and line break of every new
    turn), loss_chars and loss_sha256 (of all texts to learn from) and formatted_chars.
    """
    turns = read_turns(F.col("text"))
    new = F.slice(turns, F.col("n_repeated") + 1, F.greatest(F.lit(0), F.size(turns) - F.col("n_repeated")))
    read = windows.select(
        "conv_id", F.length("text").alias("chars"), F.size(new).alias("n"),
        F.struct("window", F.array_join(F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
                 F.array_join(learnt_texts(F.col("text"), F.col("loss")), "").alias("learnt")).alias("part"))
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                        F.sort_array(F.collect_list("part")).alias("parts"))
    said, learnt = F.array_join("parts.said", ""), F.array_join("parts.learnt", "")
    return whole.select("conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length(learnt).cast("long").alias("loss_chars"),
                        F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars")
