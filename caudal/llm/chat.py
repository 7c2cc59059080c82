"""Conversations as training windows of bounded size, in SQL expressions throughout.

Prefix sums of turn tokens cut a conversation into spans of whole turns. Each window repeats the opening
system turn and a little history before its new turns, and its loss mask covers the texts of new
assistant turns only, so every target is learnt once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Put a backslash between ``<`` and ``|``, before any there are, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role stands alone on its line, so line breaks are written as codes, too."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def head_of(role: Column) -> Column:
    return F.concat(F.lit(START), escape_role(role), F.lit("\n"))


def format_windows(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    budget: int = 1024, history: int = 128, chars_per_token: int = 4, slice_turns: int = 256,
) -> DataFrame:
    """One row per window: ``conv_id``, ``window`` (ascending within a conversation), ``text``,
    ``repeated`` (how many leading turns were in an earlier window) and ``loss_spans``, the start (from
    0) and length in code points of every assistant text to learn.

    A window holds at most ``budget`` tokens, counted as started groups of ``chars_per_token``
    characters, of which at most ``history`` repeat earlier turns; a single turn that is longer stands
    in a window of its own with the system turn and history. No text is cut.

    A conversation is ordered in slices of ``slice_turns`` turn numbers, so a very long one spreads over
    many tasks; the sums of the slices carry the prefix sums from one to the next.

    Turns go by number, equal numbers by role and text; repeated rows are turns of their own. Null roles
    and texts are empty ones, rows without a conversation id form one conversation, further columns
    are ignored, and an empty table gives no window.
    """
    turns = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("said"),
    )
    size = F.length(head_of(F.col("role"))) + F.length(escape(F.col("said"))) + len(END) + 1
    turns = turns.select(
        "*", F.ceil(size / chars_per_token).alias("tokens"),
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("key"),
        F.coalesce(F.floor(F.col("turn") / slice_turns), F.lit(-(1 << 62))).alias("slice"),
    )
    slices = turns.groupBy("key", "slice").agg(F.sum("tokens").alias("sum"), F.min(F.struct("turn", "role", "said", "tokens")).alias("first"))
    upto = W.partitionBy("key").orderBy("slice").rowsBetween(W.unboundedPreceding, 0)
    slices = slices.select(
        "key", "slice", (F.sum("sum").over(upto) - F.col("sum")).alias("before"), F.first("first").over(upto).alias("opening"),
        F.sum("sum").over(W.partitionBy("key")).alias("total"),
    )
    # An opening system turn comes before all windows, unless there is nothing else to say.
    leads = (F.col("opening.role") == "system") & (F.col("total") > F.col("opening.tokens"))
    slices = slices.withColumn("lead_in", F.when(leads, F.col("opening.tokens")).otherwise(0))
    within = W.partitionBy("key", "slice").orderBy("turn", "role", "said").rowsBetween(W.unboundedPreceding, 0)
    turns = turns.withColumn("upto", F.sum("tokens").over(within)).join(slices.select("key", "slice", "before", "lead_in"), ["key", "slice"])
    turns = turns.withColumn("begin", F.expr("before + upto - tokens - lead_in")).where("begin >= 0")
    # A turn belongs to the cell in which it starts, or stands alone if it crosses the cell's end.
    turns = turns.withColumn("room", F.greatest(F.lit(1), F.lit(budget - history) - F.col("lead_in"))).withColumn("cell", F.expr("begin div room"))
    crosses = F.col("begin") + F.col("tokens") > (F.col("cell") + 1) * F.col("room")
    turns = turns.withColumn("window", F.col("cell") * 2 + crosses.cast("long"))
    # A turn is new in its own window and repeated in those that open soon after it.
    opened = turns.groupBy("key", "conv_id", "window").agg(F.min("begin").alias("at"))
    reach = max(1, history)
    nearby = opened.select("key", F.struct("window", "at").alias("one"), F.explode(F.expr(f"array(at div {reach}, at div {reach} - 1)")).alias("stretch"))
    nearby = nearby.groupBy("key", "stretch").agg(F.collect_list("one").alias("soon"))
    turns = turns.withColumn("stretch", F.expr(f"begin div {reach}")).join(nearby, ["key", "stretch"], "left")
    later = F.filter(F.coalesce("soon", F.array()), lambda w: (w["at"] > F.col("begin")) & (w["at"] <= F.col("begin") + history))
    use = lambda window, again: F.struct(window.alias("window"), F.lit(again).alias("again"))
    uses = F.concat(F.array(use(F.col("window"), False)), F.transform(later, lambda w: use(w["window"], True)))
    parts = turns.select("conv_id", "begin", "role", "said", F.explode(uses).alias("use")).select("conv_id", "use.*", "begin", "role", "said")
    systems = slices.where("before = 0 and lead_in > 0").select("key", "opening.role", "opening.said")
    systems = opened.join(systems, "key").select("conv_id", "window", (F.col("at") > 0).alias("again"), F.lit(-1).cast("long").alias("begin"), "role", "said")
    parts = parts.unionByName(systems).select("*", head_of(F.col("role")).alias("head"), escape(F.col("said")).alias("body"))
    parts = parts.withColumn("shown", F.concat("head", "body", F.lit(END + "\n")))
    so_far = W.partitionBy("conv_id", "window").orderBy("begin").rowsBetween(W.unboundedPreceding, 0)
    parts = parts.withColumn("start", F.sum(F.length("shown")).over(so_far) - F.length("shown") + F.length("head"))
    span = F.when((F.col("role") == "assistant") & ~F.col("again"), F.struct("start", F.length("body").cast("long").alias("length")))
    return parts.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("begin", "shown"))), lambda x: x["shown"]), "").alias("text"),
        F.count_if("again").alias("repeated"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a window's text, as an array of structs ``role``, ``text``."""
    shown = F.split(text, r"<\|im_end\|>\n")
    return F.transform(
        F.slice(shown, 1, F.size(shown) - 1),
        lambda x: F.struct(
            unescape_role(F.substr(x, F.lit(len(START) + 1), F.locate("\n", x) - len(START) - 1)).alias("role"),
            unescape(F.substr(x, F.locate("\n", x) + 1)).alias("text"),
        ),
    )


def conversation_digests(turns: DataFrame, **settings) -> DataFrame:
    """Format conversations and read each back from its windows: number and digest of its turns, length
    and digest of all text under the loss mask, and the length of the formatted text.

    Comparing these with the input shows that no turn was lost, changed or learnt twice."""
    windows = format_windows(turns, **settings)
    learnt = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    read = read_turns(F.col("text"))
    windows = windows.select(
        "conv_id", "window", F.length("text").alias("chars"), F.array_join(learnt, "").alias("learnt"),
        F.slice(read, F.col("repeated").cast("int") + 1, F.greatest(F.size(read), F.lit(1))).alias("new"),
    )
    windows = windows.select(
        "conv_id", "window", "chars", "learnt", F.size("new").alias("turns"),
        F.array_join(F.transform("new", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
    )
    whole = windows.groupBy("conv_id").agg(
        F.sum("turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("window", "said", "learnt"))).alias("parts"),
    )
    said, learnt = F.array_join("parts.said", ""), F.array_join("parts.learnt", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars",
    )
