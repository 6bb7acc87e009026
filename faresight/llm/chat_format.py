"""Format conversations as training windows of a bounded number of tokens.

Prefix sums of the turns' tokens cut each conversation into windows between turns. A later window
repeats the conversation's system turn and the last turns before it, up to a limit, so that it can
be read alone. Loss is taken on the assistant turns that are new in a window; repeated ones are masked.

A turn is written `<|im_start|>role<|im_sep|>text<|im_end|>`. Inside roles and texts, `<` before any
backslashes and a `|` gets one backslash more, so no text can pose as a mark, and taking one away
gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
BUDGET = 1024
HISTORY = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_windows(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Per window: conv, window (from 0), text, n_repeated (turns at its start that are repeats), n_tokens and loss.

    loss: array of (start, length) in characters of the window's text, the assistant texts to learn
    from. Tokens are estimated as a third of a turn's UTF-8 bytes, which
    is one for each Chinese or Japanese character. New turns fill half of what the budget
    leaves beside the history and the system turn, and a turn may reach over that end; so a window keeps to the budget unless
    a turn is longer than that half. Turns are never cut.

    Rows go by turn, then role and text; a null role or text is empty, null turns come first, and rows of a
    null conversation are one conversation. Repeated rows are turns of their own.
    """
    rows = turns.select(F.col(f"`{conv}`").alias("conv"), F.col(f"`{turn}`").alias("turn"), F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    marked = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR), escape(F.col("text")), F.lit(END))
    rows = rows.withColumn("marked", marked).withColumn("tokens", F.ceil(F.octet_length("marked") / 3))

    so_far = Window.partitionBy("conv").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("place", F.count(F.lit(1)).over(so_far)).withColumn("upto", F.sum("tokens").over(so_far))
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    whole = Window.partitionBy("conv")
    system = F.coalesce(F.max(F.when(is_system, F.col("tokens"))).over(whole), F.lit(0))
    rows = rows.withColumn("step", F.greatest(F.lit(1), F.floor((budget - history - system) / 2)))
    rows = rows.withColumn("window", F.dense_rank().over(Window.partitionBy("conv").orderBy(F.floor((F.col("upto") - 1) / F.col("step")))) - 1)

    rows = rows.withColumn("windows", F.max("window").over(whole) + 1).withColumn("window_end", F.max("upto").over(Window.partitionBy("conv", "window")))
    is_history = F.col("window_end") - F.col("upto") + F.col("tokens") <= history
    later = F.when(is_system & (F.col("window") + 1 < F.col("windows")), F.sequence(F.col("window") + 1, F.col("windows") - 1)).when(
        is_history & (F.col("window") + 1 < F.col("windows")), F.array(F.col("window") + 1)).otherwise(F.expr("cast(array() as array<int>)"))
    placed = rows.withColumn("shown", F.explode(F.concat(F.array("window"), later)))

    new = F.col("shown") == F.col("window")
    learnt = F.when(new & (F.col("role") == "assistant"), F.char_length(escape(F.col("text"))))
    parts = placed.groupBy("conv", F.col("shown").alias("window")).agg(
        F.sort_array(F.collect_list(F.struct("place", "marked", learnt.alias("learnt")))).alias("parts"),
        F.sum(F.when(new, 0).otherwise(1)).alias("n_repeated"), F.sum("tokens").alias("n_tokens"))
    loss = F.expr(f"""aggregate(parts, struct(0 as at, cast(array() as array<struct<start:int,length:int>>) as spans), (a, p) -> struct(
        a.at + char_length(p.marked) as at,
        if(p.learnt is null, a.spans, concat(a.spans, array(struct(a.at + char_length(p.marked) - {len(END)} - p.learnt as start, p.learnt as length)))) as spans), a -> a.spans)""")
    return parts.select(F.col("conv").alias(conv), "window", F.array_join(F.transform("parts", lambda p: p["marked"]), "").alias("text"), "n_repeated", "n_tokens", loss.alias("loss"))


def read_windows(windows: DataFrame, conv: str = "conv_id") -> DataFrame:
    """Read conversations back from their windows: conv, turns (role and text), learnt (the text under the loss mask) and formatted_chars."""
    marked = F.slice(F.split("text", r"<\|im_start\|>"), F.col("n_repeated") + 2, F.size(F.split("text", r"<\|im_start\|>")))
    halves = F.transform(marked, lambda t: F.split(F.substring_index(t, END, 1), r"<\|im_sep\|>"))
    turns = F.transform(halves, lambda h: F.struct(unescape(h[0]).alias("role"), unescape(h[1]).alias("text")))
    learnt = F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"]))), "")
    read = windows.select(conv, F.struct("window", turns.alias("turns"), learnt.alias("learnt"), F.char_length("text").cast("long").alias("chars")).alias("w"))
    every = read.groupBy(conv).agg(F.sort_array(F.collect_list("w")).alias("w"))
    return every.select(conv, F.flatten("w.turns").alias("turns"), F.array_join("w.learnt", "").alias("learnt"), F.expr("aggregate(w.chars, 0L, (a, c) -> a + c)").alias("formatted_chars"))


def conversation_digests(turns: DataFrame, conv: str = "conv_id") -> DataFrame:
    """Format conversations, read them back, and return their counts and checksums."""
    back = read_windows(format_windows(turns, conv), conv)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        conv, F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
