"""Chat formatting: preference pairs with one prompt and two masked completions.

The chosen and the rejected conversation of a pair usually begin with the same turns.
The longest common prefix of turns is rendered once as the prompt; what follows on either
side is a completion.  Its mask lists the character ranges that an assistant wrote, end
mark included, so that training counts no loss on other turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from chirpline.functions.pinning import pin

END = "<|end|>\n"


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit(END))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def _mask(turns: Column) -> Column:
    """Ranges ``start`` to ``end`` (exclusive, in characters) of what assistants wrote in the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("ranges"))

    def add(acc: Column, turn: Column) -> Column:
        begin = acc["at"] + F.length(_head(turn))
        end = begin + F.length(_body(turn))
        written = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(acc["ranges"], written)).otherwise(acc["ranges"]).alias("ranges"))

    return F.aggregate(turns, start, add, lambda acc: acc["ranges"])


def preference_pairs(turns: DataFrame) -> DataFrame:
    """One row per ``pair_id`` with ``prompt``, and ``chosen`` and ``rejected`` with their masks.

    ``turns`` has ``pair_id``, ``is_chosen``, ``turn``, ``role`` and ``text``.  Rows that repeat in
    all of these count once; turns with equal numbers follow each other by role and text,
    and a null number comes first.  A null role is a user's and a null text is empty.  If
    one side begins with the whole other side, or is missing, its completion is empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = turns.groupBy("pair_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("is_chosen"), turn))).alias("a"),
        F.sort_array(F.collect_set(F.when(~F.col("is_chosen"), turn))).alias("b"),
    )
    bare = lambda side: F.transform(side, lambda t: F.struct(t["role"], t["text"]))
    same = F.zip_with(bare("a"), bare("b"), lambda x, y: x.eqNullSafe(y))
    # The first turn that differs, counted from 1; sides of unequal length differ where one ends.
    sides = pin(sides, F.array_position(same, F.lit(False)), "split", "pair_id", "a", "b")
    shared = F.when(F.col("split") == 0, F.size("a")).otherwise(F.col("split") - 1).cast("int")
    sides = pin(sides, shared, "shared", "pair_id", "a", "b")
    rest = lambda side: F.slice(side, F.col("shared") + 1, F.greatest(F.size(side) - F.col("shared"), F.lit(0)))
    return sides.select(
        "pair_id", F.col("shared").alias("prompt_turns"), _render(F.slice("a", F.lit(1), F.col("shared"))).alias("prompt"),
        _render(rest("a")).alias("chosen"), _mask(rest("a")).alias("chosen_mask"),
        _render(rest("b")).alias("rejected"), _mask(rest("b")).alias("rejected_mask"),
    )
