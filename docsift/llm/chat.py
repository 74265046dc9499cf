"""Chat transcripts as training text: one marked string a conversation, and its loss mask."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.llm.texts import plain_rows


@dataclass(frozen=True)
class ChatTemplate:
    """The marks that stand around the texts of each role.

    ``roles`` has (role, mark before, mark after).  Any other role is written out between the
    first two marks of ``other`` and closed by its third.  ``between`` parts texts of one role
    that follow each other.  Texts of the roles in ``learned`` are what a model is trained on.
    A mark's first character may stand nowhere else in a mark, and no mark may start another:
    then no text, once escaped, can be taken for a mark, alone or together with its neighbours.
    """

    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYS]", "[/SYS]"), ("user", "[INST]", "[/INST]"), ("assistant", "<s>", "</s>"))
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    between: str = "[NEXT]"
    learned: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        marks = self.marks()
        first = {m[0] for m in marks}
        if ("\\" in "".join(marks) or any(first & set(m[1:]) for m in marks)
                or any(a != b and b.startswith(a) for a in marks for b in marks)
                or len(set(marks)) < len(marks)):
            raise ValueError("these marks could be confused with each other or with texts")

    def marks(self) -> list[str]:
        return [m for _, *pair in self.roles for m in pair] + [*self.other, self.between]

    def escape(self, text: Column) -> Column:
        """``text`` with a backslash behind the first character of every mark, and none of its own single."""
        marks = "|".join(map(_quoted, self.marks()))
        return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"(?s)(?=(?:{marks}))(.)", r"$1\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _quoted(mark: str) -> str:
    return re.sub(r"([^\w\s])", r"\\\1", mark)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: conv_id, formatted text, and its loss mask in run lengths.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by number, nulls first, then
    by role and text; repeated rows are turns of their own.  Null roles and texts count as empty.
    Rows without a conv_id form one conversation.  Neighbouring turns of one role share one pair
    of marks.  ``loss`` (array of chars, learned) covers the formatted text from start to end; only
    the texts of learned roles are marked, not what stands around or between them.
    A conversation becomes one value, so it has to fit in a task's memory.  An empty table
    gives an empty result.
    """
    rows = plain_rows(turns, conv_id="conv_id", turn="turn", role=F.coalesce(F.col("role"), F.lit("")),
                      text=F.coalesce(F.col("text"), F.lit("")))
    held = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("t"))

    def edges(side: int) -> Column:
        """Places (from 0) of turns whose neighbour on this side has another role or is missing."""
        places = F.sequence(F.lit(0), F.size("t") - 1)
        return F.filter(places, lambda i: ~F.get(F.col("t"), i + side)["role"].eqNullSafe(
            F.get(F.col("t"), i)["role"]))

    merged = held.select("conv_id", F.transform(
        F.arrays_zip(edges(-1).alias("first"), edges(1).alias("last")),
        lambda r: F.struct(F.get(F.col("t"), r["first"])["role"].alias("role"),
                           F.slice("t", r["first"] + 1, r["last"] - r["first"] + 1)["text"].alias("texts"))
    ).alias("merged"))

    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def pieces(block: Column) -> Column:
        role, no = block["role"], F.lit(False)
        opening = F.concat(F.lit(template.other[0]), template.escape(role), F.lit(template.other[1]))
        closing = F.lit(template.other[2])
        for name, before, after in template.roles:
            opening = F.when(role == name, before).otherwise(opening)
            closing = F.when(role == name, after).otherwise(closing)
        texts = F.flatten(F.transform(block["texts"], lambda x, i: F.array(
            piece(F.when(i == 0, opening).otherwise(template.between), no),
            piece(template.escape(x), role.isin(*template.learned)))))
        return F.concat(texts, F.array(piece(closing, no)))

    return (merged.select("conv_id", F.flatten(F.transform("merged", pieces)).alias("pieces"))
            .select("conv_id", F.array_join(F.col("pieces")["text"], "").alias("text"),
                    F.transform("pieces", lambda p: F.struct(F.char_length(p["text"]).alias("chars"),
                                                             p["learned"].alias("learned"))).alias("loss")))


def read_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Adds the turns (role, text, learned), read back from the formatted text alone."""
    closing = "|".join(_quoted(m) for m in [*(after for *_, after in template.roles), template.other[2]])

    def turns_of(block: Column) -> Column:
        def inner(before: str, after: str) -> Column:
            return F.substring(block, F.lit(len(before) + 1), F.char_length(block) - len(before) - len(after))

        named = F.split(inner(template.other[0], template.other[2]), _quoted(template.other[1]), 2)
        role, texts = template.unescape(named[0]), F.get(named, F.lit(1))
        for name, before, after in template.roles:
            known = block.startswith(before)
            role = F.when(known, name).otherwise(role)
            texts = F.when(known, inner(before, after)).otherwise(texts)
        return F.transform(F.split(texts, _quoted(template.between), -1), lambda x: F.struct(
            role.alias("role"), template.unescape(x).alias("text"), role.isin(*template.learned).alias("learned")))

    blocks = F.filter(F.split("text", f"(?<=(?:{closing}))", -1), lambda b: b != "")
    return formatted.select("conv_id", "text", F.flatten(F.transform(blocks, turns_of)).alias("turns"))
