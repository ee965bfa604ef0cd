"""Conversations as training texts: windows of whole turns within a token budget, with a loss mask.

Prefix sums of turn tokens decide where a window ends. Every later window opens with the system turn
and with the last turns before it, as far as the history limit goes. Only assistant texts that a window
shows for the first time are targets, so each one counts once in the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Beginnings and rests of control strings: those of this template, and common ones that tokenizers know.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|/?SYS>|/?TOOL)"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|/?SYS>|/?TOOL)"
TOKEN = r"\w+|[^\w\s]"


def escaped(text: Column) -> Column:
    """``text`` with one more backslash inside everything that looks like a control string."""
    return F.regexp_replace(text, F.lit(_CONTROL), F.lit(r"$1\\$2$3"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, F.lit(_ESCAPED), F.lit("$1$2$3"))


def _shown(turn: Column) -> Column:
    return F.concat(F.lit(TURN), turn["role"], F.lit(SAYS), turn["text"], F.lit(END))


def _system_tokens(turns: Column) -> Column:
    return F.when(turns[0]["role"] == "system", turns[0]["tokens"]).otherwise(0)


def _window(turns: Column, start: Column, stop: Column, budget: int, history: int) -> Column:
    """The window of new turns ``start`` to ``stop``, counted from 1, as a struct."""
    first = turns[start - 1]
    begun = first["upto"] - first["tokens"]
    spare = F.least(F.lit(history), F.lit(budget) - _system_tokens(turns) - (turns[stop - 1]["upto"] - begun))
    repeated = F.filter(F.slice(turns, 1, start - 1), lambda t: (
        ((t["place"] == 1) & (t["role"] == "system")) | (begun - t["upto"] + t["tokens"] <= spare)))
    new = F.slice(turns, start, stop - start + 1)
    before = F.array_join(F.transform(repeated, _shown), "")
    ends = F.aggregate(
        new, F.struct(F.length(before).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss")),
        lambda done, t: F.struct(
            (done["at"] + F.length(_shown(t))).alias("at"),
            F.when(t["role"] == "assistant", F.concat(done["loss"], F.array(F.struct(
                (done["at"] + len(TURN + SAYS) + F.length(t["role"])).alias("start"), F.length(t["text"]).alias("length")))))
            .otherwise(done["loss"]).alias("loss")))
    return F.struct(F.concat(before, F.array_join(F.transform(new, _shown), "")).alias("text"),
                    F.size(repeated).alias("repeated"), ends["loss"].alias("loss"))


def formatted(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """One row per ``conv_id`` with its ``windows``, from columns ``conv_id``, ``turn``, ``role`` and ``text``.

    A window is a struct of its ``text``, the number of ``repeated`` turns it opens with, and its
    ``loss`` mask: 0-based starts and lengths, in characters of ``text``. It holds at most ``budget``
    tokens (words and symbols), unless the system turn and one new turn alone exceed it: turns are never
    cut. Repeated turns other than the system turn take at most ``history`` tokens.

    Turns come in the order of ``turn``, null ones last; ties go by role and text, and repeated rows are
    repeated turns. Null roles and texts count as empty. A conversation is one record of training data,
    so its turns meet in one row. An empty table gives an empty result.
    """
    role, text = (escaped(F.coalesce(c, F.lit(""))).alias(c) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role, text, F.coalesce(F.regexp_count("text", F.lit(TOKEN)), F.lit(0)).alias("tokens"))
    order = W.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    placed = rows.select("conv_id", F.struct(
        F.row_number().over(order).alias("place"), "role", "text", F.col("tokens").cast("long").alias("tokens"),
        F.sum("tokens").over(order.rowsBetween(W.unboundedPreceding, 0)).alias("upto")).alias("t"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    turns_of = F.col("turns")
    room = lambda done: F.when(F.size(done["starts"]) == 1, budget).otherwise(budget - history - _system_tokens(turns_of))
    starts = F.aggregate(
        turns_of, F.struct(F.lit(0).cast("long").alias("begun"), F.array().cast("array<int>").alias("starts")),
        lambda done, t: F.when(
            (t["place"] == 1) | ((t["upto"] - done["begun"] > room(done)) & (t["place"] > F.element_at(done["starts"], -1))),
            F.struct((t["upto"] - t["tokens"]).alias("begun"), F.concat(done["starts"], F.array(t["place"])).alias("starts")),
        ).otherwise(done))["starts"]
    spans = whole.select("conv_id", "turns", starts.alias("starts"))
    stops = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("turns") + 1))
    return spans.select("conv_id", F.transform(
        F.arrays_zip("starts", stops.alias("stops")),
        lambda s: _window(turns_of, s["starts"], s["stops"] - 1, budget, history)).alias("windows"))


def read_turns(window: Column) -> Column:
    """The turns that ``window`` shows for the first time, as structs of ``role`` and ``text``."""
    shown = F.filter(F.split(window["text"], F.lit(r"<\|end\|>")), lambda s: s != "")
    new = F.slice(shown, window["repeated"] + 1, F.size(shown))
    return F.transform(new, lambda s: F.struct(
        unescaped(F.substring_index(F.substr(s, F.lit(len(TURN) + 1)), SAYS, 1)).alias("role"),
        unescaped(F.substring_index(s, SAYS, -1)).alias("text")))


def read_targets(window: Column) -> Column:
    """The texts under the loss mask of ``window``, in order."""
    return F.transform(window["loss"], lambda s: unescaped(F.substr(window["text"], s["start"] + 1, s["length"])))


def digests(formatted_rows: DataFrame) -> DataFrame:
    """Counts and digests per conversation of the turns and targets read back from its windows."""
    both = formatted_rows.select(
        "conv_id", F.flatten(F.transform("windows", read_turns)).alias("turns"),
        F.array_join(F.flatten(F.transform("windows", read_targets)), "").alias("loss"),
        F.aggregate("windows", F.lit(0).cast("long"), lambda n, w: n + F.length(w["text"])).alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return both.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")
