"""Conversations from messages that quote each other.

Mail and forum messages repeat what they answer in lines that start with ``>``,
one more for each level of quoting. The quoted lines tell which message is
answered: their normalised text is hashed and joined to the lines that messages
wrote themselves. The quotes are then no longer needed, and the messages are
ordered so that every reply follows what it answers.

Only DataFrame functions are used, and no conversation is gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellflow.llm.frames import fresh_name, stored

#: quote marks at the start of a line, spaces between them allowed
MARKS = r"^\s*(>\s*)+"


def quote_level(line: Column) -> Column:
    """Number of quote marks before the text of a line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"\s", ""))


def normalised(line: Column) -> Column:
    """A line without quote marks, in lower case and with single spaces."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, MARKS, ""), r"\s+", " ")))


def link_replies(
    messages: DataFrame, thread_col: str = "conv_id", place_col: str = "turn", text_col: str = "text"
) -> DataFrame:
    """Messages without quotes, with columns reply_to, root, depth and quoted_lines.

    ``reply_to`` is the place of the answered message, an earlier one of the same
    thread: the latest whose whole text is quoted at level one. Deeper quotes tell equal
    texts apart: a message that itself quoted what stands there goes before a later one
    that did not. If no whole text is quoted, the quoted lines decide: the answer is to the latest message that can have written
    them all or, if several messages are quoted, to the latest that brought a new line. ``root`` is
    the message at the start of the chain and ``depth`` the number of replies
    since, so ordering a thread by (root, depth, place) puts replies after what
    they answer. Input columns of these names are replaced.

    Messages that quote nothing known have no reply_to and are roots. Rows with
    the same thread and place count as one message for linking, and each comes back.
    Rows with a NULL thread or place are returned unlinked. A NULL text stays NULL.
    """
    thread, place = F.col(thread_col), F.col(place_col)
    lines = F.split(F.col(text_col), "\n", -1)
    parsed = F.transform(lines, lambda x: F.struct(quote_level(x).alias("level"), normalised(x).alias("line")))
    cut = messages.select(thread.alias("thread"), place.alias("place"), parsed.alias("lines")).where("thread is not null and place is not null")

    def passages(first: int) -> Column:
        """Hashes of the text at each level from ``first`` on, levels counted from there."""
        said = F.filter("lines", lambda x: (x["level"] >= first) & (x["line"] != ""))
        levels = F.array_sort(F.array_distinct(F.transform(said, lambda x: x["level"])))

        def passage(n: Column) -> Column:
            text = F.transform(F.filter(said, lambda x: x["level"] == n), lambda x: x["line"])
            return F.struct((n - first).alias("level"), F.xxhash64(F.array_join(text, "\n")).alias("hash"))

        return F.transform(levels, passage)

    def parts(level: int) -> Column:
        """Hashes of the lines of a level, and of its whole text: alone, then with what that quotes, level by level."""

        def part(levels: Column, hashed: Column) -> Column:
            return F.struct(F.lit(level).alias("level"), levels.alias("levels"), F.xxhash64(hashed).alias("hash"))

        found = F.filter("lines", lambda x: (x["level"] == level) & (x["line"] != ""))
        whole = F.col(f"from_{level}")
        return F.concat(
            F.transform(found, lambda x: part(F.lit(0), x["line"])),
            F.transform(whole, lambda _, i: part(i + 1, F.slice(whole, 1, i + 1))),
        )

    cut = cut.withColumns({"from_0": passages(0), "from_1": passages(1)})
    cut = stored(cut.select("thread", "place", F.explode(F.concat(parts(0), parts(1))).alias("part")).select("thread", "place", "part.*"), "message-lines")
    # one row for each quoted line, however many messages wrote it; quotes come before what their own message wrote
    earlier = Window.partitionBy("thread", "levels", "hash").orderBy("place", F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    writer = F.when(F.col("level") == 0, F.col("place"))
    quotes = cut.withColumns({"first": F.min(writer).over(earlier), "latest": F.max(writer).over(earlier)}).where("level = 1 and first is not null")
    line = F.col("levels") == 0
    parents = quotes.groupBy("thread", "place").agg(
        F.coalesce(
            F.max(F.when(~line, F.struct("levels", "latest")))["latest"],
            F.greatest(F.max(F.when(line, F.col("first"))), F.min(F.when(line, F.col("latest")))),
        ).alias("reply_to")
    )
    chains = _chains(parents)

    own = F.filter(lines, lambda x: quote_level(x) == 0)
    written = F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")
    quoted = F.coalesce(F.size(lines) - F.size(own), F.lit(0))
    added = {"reply_to", "root", "depth", "quoted_lines"}
    kept = messages.select(*(c for c in messages.columns if c.lower() not in added))
    kept = kept.withColumns({"quoted_lines": F.when(F.col(text_col).isNull(), 0).otherwise(quoted), text_col: F.when(quoted > 0, written).otherwise(F.col(text_col))})
    linked_thread, linked_place = fresh_name(kept, "linked_thread"), fresh_name(kept, "linked_place")
    same = (thread == F.col(linked_thread)) & (place == F.col(linked_place))
    chains = chains.withColumnsRenamed({"thread": linked_thread, "place": linked_place})
    return kept.join(chains, same, "left").select(
        *(c for c in kept.columns if c != "quoted_lines"),
        "reply_to",
        F.coalesce("root", place).alias("root"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "quoted_lines",
    )


def _chains(parents: DataFrame) -> DataFrame:
    """Root and depth of every reply (thread, place, reply_to), doubling the steps taken in each round."""
    known = stored(parents.select("*", F.col("reply_to").alias("root"), F.lit(1).alias("depth")), "reply-chains")
    while True:
        up = known.select("thread", F.col("place").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        longer = known.join(up, ["thread", "root"], "left").select(
            "thread",
            "place",
            "reply_to",
            F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved"),
        )
        longer = stored(longer, "reply-chains")
        if longer.where("moved").isEmpty():
            return longer.drop("moved")
        known = longer.drop("moved")
