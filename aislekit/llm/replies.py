"""Chat conversations from mail-like messages by linking quotations to the messages they quote.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislekit.llm.common import stored

# Marks before a quoted line, as in "> > text".
MARKS = r"^((?:>[ \t]?)+)"
# A line that introduces a quotation.
ATTRIBUTION = r"(?i)^on .{1,200} wrote:\s*$"
# Spans of time in which equal messages are searched apart, so that very common words don't meet in one task.
SPANS = 256


def _key(text: Column) -> Column:
    """Equal for texts that differ in case and white space only."""
    return F.md5(F.lower(F.trim(F.regexp_replace(text, r"\s+", " "))))


def _once(column: Column) -> Column:
    """A generator's result is computed once, however often it is used."""
    return F.explode(F.array(column))


def _read(messages: DataFrame) -> DataFrame:
    """message_id, role, ``levels`` (own words, then the quoted ones from the newest on) and their ``keys``."""
    message = [F.col("message_id"), F.col("role")]
    marked = F.transform(F.split("text", r"\r?\n"), lambda line: F.struct(line.alias("line"), F.regexp_extract(line, MARKS, 1).alias("marks")))
    lines = F.transform(marked, lambda x, k: F.struct((F.length(x["marks"]) - F.length(F.translate(x["marks"], ">", ""))).alias("depth"), k.alias("at"),
                                                      F.substring(x["line"], F.length(x["marks"]) + 1, F.length(x["line"])).alias("words")))
    read = messages.where("message_id is not null and text is not null").select(*message, _once(F.sort_array(F.filter(lines, lambda x: ~x["words"].rlike(ATTRIBUTION)))).alias("lines"))
    read = read.where("lines[0].depth = 0")
    starts = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda k: (k == 0) | (F.get("lines", k)["depth"] != F.get("lines", k - 1)["depth"]))
    read = read.select(*message, "lines", _once(starts).alias("starts"))
    levels = F.transform("starts", lambda s, k: F.trim(F.array_join(F.transform(
        F.slice("lines", s + 1, F.coalesce(F.get("starts", k + 1), F.size("lines")) - s), lambda x: x["words"]), "\n")))
    read = read.select(*message, _once(levels).alias("levels")).where("levels[0] <> ''")
    read = read.select(*message, _once(F.filter("levels", lambda x: x != "")).alias("levels"))
    return read.select(*message, "levels", _once(F.transform("levels", _key)).alias("keys"))


def _names(depth: Column | int) -> Column:
    """What the words at a depth are looked up by: with all that they quote, with the next level, and alone."""
    rest = lambda n: F.md5(F.array_join(F.slice("keys", F.lit(depth) + 1, n), ","))
    return F.transform(F.array(rest(F.size("keys")), rest(F.lit(2)), F.get("keys", F.lit(depth))), F.unhex)


def conversations_from_replies(messages: DataFrame) -> DataFrame:
    """One conversation per message that nobody answers: conversation_id, n_turns, turns and chat.

    ``messages`` has message_id (rising with time), role and text.  A message answers the latest earlier
    one whose own words it quotes first; those that quote the same passages themselves go before others.
    Where no message has the words quoted first, the passages quoted inside them are looked up in turn.
    ``turns`` (message_id, role, text) runs from the first message along the answers to the last, whose
    message_id is the conversation_id, and holds no quotations; quoted words whose message is missing
    are turns with null message_id and role.  Messages without words of their own are left out.
    Repeated rows count once; other columns are ignored.
    """
    read = _read(messages)
    said = stored(read.select("message_id", "role", F.col("levels")[0].alias("text"), _names(0).alias("names"),
                              F.when(F.size("keys") > 1, _names(1)).alias("quoted")), "messages")
    cuts = sorted(set(said.approxQuantile("message_id", [k / SPANS for k in range(1, SPANS)], 0.2 / SPANS)))
    spans = Bucketizer(splits=[-float("inf"), *(cuts or [0.0]), float("inf")], inputCol="message_id", outputCol="span")
    quotes = said.where("quoted is not null").select("message_id", F.lit(1).alias("depth"), F.col("quoted").alias("names"))
    links = stored(_latest_earlier(said, quotes, spans), "links")
    own = said.select("message_id", "role", "text").dropDuplicates(["message_id"])
    turn = lambda number, role, text: F.struct(number.cast("long").alias("message_id"), role.cast("string").alias("role"), text.alias("text"))
    spoken = F.array(turn(F.col("message_id"), F.col("role"), F.col("text")))

    lost = stored(quotes.select("message_id").distinct().join(links, "message_id", "left_anti"), "lost")
    if not lost.isEmpty():
        lost = stored(read.join(lost, "message_id", "left_semi").dropDuplicates(["message_id"]).select("message_id", "levels", "keys"), "lost")
        deeper = lost.where("size(keys) > 2").select("message_id", "keys", F.explode(F.sequence(F.lit(2), F.size("keys") - 1)).alias("depth"))
        more = stored(_latest_earlier(said, deeper.select("message_id", "depth", _names(F.col("depth")).alias("names")), spans), "links")
        links = links.union(more)
        missing = F.slice("levels", 2, F.coalesce(F.col("depth"), F.size("levels")) - 1)
        missing = F.transform(F.reverse(missing), lambda words: turn(F.lit(None), F.lit(None), words))
        own = own.join(lost.join(more, "message_id", "left").select("message_id", missing.alias("missing")), "message_id", "left")
        spoken = F.when(F.col("missing").isNull(), spoken).otherwise(F.concat("missing", spoken))

    last = said.select("message_id").distinct().join(links.select(F.col("parent").alias("message_id")), "message_id", "left_anti")
    turns = _paths(last, links).join(own.select("message_id", spoken.alias("spoken")), "message_id")
    threads = turns.groupBy("conversation_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("place")).alias("order"), "spoken"))).alias("turns"))
    threads = threads.select("conversation_id", _once(F.flatten("turns.spoken")).alias("turns"))
    chat = F.array_join(F.transform("turns", lambda t: F.concat(F.lit("<|"), F.coalesce(t["role"], F.lit("unknown")), F.lit("|>\n"), t["text"])), "\n")
    return threads.select("conversation_id", F.size("turns").alias("n_turns"), "turns", chat.alias("chat"))


def _latest_earlier(said: DataFrame, quotes: DataFrame, spans: Bucketizer) -> DataFrame:
    """For each message (message_id) the least depth at which a quotation has an original, and the ``parent``.

    Equal words are searched within each span of time; of earlier spans only the latest message counts.
    """
    sides = said.select("message_id", F.lit(None).cast("int").alias("depth"), "names").union(quotes.select("message_id", "depth", "names"))
    rows = spans.transform(sides).select("message_id", "depth", "span", F.posexplode("names").alias("rank", "name"))
    original = F.when(F.col("depth").isNull(), F.col("message_id"))
    before = Window.partitionBy("name", "span").orderBy("message_id", F.col("depth").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = rows.withColumn("near", F.max(original).over(before))
    ended = rows.groupBy("name", "span").agg(F.max(original).alias("latest"))
    earlier = Window.partitionBy("name").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    ended = ended.select("name", "span", F.max("latest").over(earlier).alias("far")).where("far is not null")
    found = near.where("depth is not null").join(ended, ["name", "span"], "left").withColumn("parent", F.coalesce("near", "far")).where("parent is not null")
    best = found.groupBy("message_id").agg(F.min(F.struct("depth", "rank", "parent")).alias("best"))
    return best.select("message_id", "best.depth", "best.parent")


def _paths(last: DataFrame, links: DataFrame) -> DataFrame:
    """Every message on the way from each last message back to its first: conversation_id, message_id, place.

    Tables of 1, 2, 4, ... steps back are joined from the longest on, so a thread of a thousand answers
    takes ten joins, and each place is reached once.
    """
    steps = [links.select("message_id", "parent")]
    while not steps[-1].isEmpty():
        further = steps[-1].select(F.col("message_id").alias("parent"), F.col("parent").alias("_parent"))
        steps.append(stored(steps[-1].join(further, "parent").select("message_id", F.col("_parent").alias("parent")), "steps"))
    paths = last.select(F.col("message_id").alias("conversation_id"), "message_id", F.lit(0).alias("place"))
    for k in reversed(range(len(steps) - 1)):
        both = F.array(F.struct("message_id", "place"), F.struct(F.col("parent").alias("message_id"), (F.col("place") + 2**k).alias("place")))
        paths = paths.join(steps[k], "message_id", "left").select("conversation_id", F.inline(F.filter(both, lambda x: x["message_id"].isNotNull())))
    return paths
