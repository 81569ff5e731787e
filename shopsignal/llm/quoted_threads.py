"""Conversations rebuilt from messages that quote each other.

Mail and forum messages repeat what they answer behind ``>`` marks, quotes of quotes
behind several. Every run of lines at one quote level is a passage; a quoted passage
leads to the earliest message of the conversation that wrote it. A passage that nobody
wrote as a whole is part of a longer one, so its single sentences are looked up. Only
built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.llm.tables import stored

MARKS = r"^(?:[ \t]*>)+[ \t]?"


def _hash(text: Column) -> Column:
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")))


def _passages(messages: DataFrame) -> DataFrame:
    """Runs of lines at one quote level: ``message``, ``level``, ``run`` (their order), ``body``, ``hash``, ``sentences`` (hashes)."""
    lines = messages.select("message", F.posexplode(F.split("text", r"\r?\n")).alias("line", "body"))
    lines = lines.select(
        "message",
        "line",
        F.length(F.regexp_replace(F.regexp_extract("body", MARKS, 0), r"[^>]", "")).alias("level"),
        F.regexp_replace("body", MARKS, "").alias("body"),
    ).where(r"body rlike '\\S'")
    order = Window.partitionBy("message").orderBy("line")
    turned = F.coalesce(F.lag("level").over(order) != F.col("level"), F.lit(True)).cast("int")
    runs = lines.withColumn("turned", turned).withColumn("run", F.sum("turned").over(order))
    parts = runs.groupBy("message", "run", "level").agg(F.sort_array(F.collect_list(F.struct("line", "body"))).alias("lines"))
    parts = parts.select("message", "run", "level", F.array_join("lines.body", "\n").alias("body"))
    sentences = F.filter(F.split("body", r"\n|(?<=[.!?])\s+"), lambda s: s.rlike(r"\S"))
    return parts.select("*", _hash(F.col("body")).alias("hash"), F.array_distinct(F.transform(sentences, _hash)).alias("sentences"))


def _first_writers(own: DataFrame) -> DataFrame:
    return own.groupBy("conversation", "hash").agg(F.min(F.struct("turn", "message")).alias("by"))


def link_quotes(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per message, without quotes and with its place in the thread of replies.

    Columns: the conversation, turn and role columns, ``text`` (own words only),
    ``parent_turn`` (the message answered: the latest one quoted at the first level),
    ``root_turn`` and ``depth`` (answers between it and the root). Sorted by
    conversation, root_turn and turn, every message follows the one that it answers.

    A quote that no earlier message of the conversation wrote gives no link. Rows
    equal in these four columns count once; a NULL text has no words, a NULL turn no links.
    """
    names = ["conversation", "turn", "role", "text"]
    messages = df.select(*[F.col(c).alias(n) for c, n in zip((conversation, turn, role, text), names)]).distinct()
    messages = stored(messages.withColumn("message", F.xxhash64(*names)), "messages")
    passages = stored(_passages(messages), "passages")
    places = messages.select("message", "conversation", "turn")

    own = passages.where("level = 0")
    written = own.join(places, "message").where("turn is not null")
    quoted = passages.where("level = 1").join(places, "message")
    whole = quoted.join(_first_writers(written), ["conversation", "hash"]).where("by.turn < turn")
    whole = stored(whole.select("message", "run", "by"), "whole-quotes")
    parts = quoted.join(whole, ["message", "run"], "left_anti").select("message", "conversation", "turn", F.explode("sentences").alias("hash"))
    sentences = written.select("message", "conversation", "turn", F.explode("sentences").alias("hash"))
    parts = parts.join(_first_writers(sentences), ["conversation", "hash"]).where("by.turn < turn")
    parents = whole.select("message", "by").union(parts.select("message", "by")).groupBy("message").agg(F.max("by").alias("by"))
    parents = stored(parents.select("message", F.col("by.turn").alias("parent_turn"), F.col("by.message").alias("up")), "replies")

    # Each round doubles the distance that "up" leads towards the root.
    above = parents.select("message", "up", F.lit(1).cast("long").alias("depth"))
    while True:
        further = above.select(F.col("message").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        joined = above.join(further, "up", "left")
        moved = stored(joined.select("message", F.coalesce("next", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")), "reply-roots")
        above = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break

    texts = own.groupBy("message").agg(F.sort_array(F.collect_list(F.struct("run", "body"))).alias("runs"))
    texts = texts.select("message", F.array_join("runs.body", "\n").alias("own"))
    roots = above.join(places.select(F.col("message").alias("up"), F.col("turn").alias("root_turn")), "up").select("message", "root_turn", "depth")
    found = messages.join(texts, "message", "left").join(parents.drop("up"), "message", "left").join(roots, "message", "left")
    return found.select(
        F.col("conversation").alias(conversation),
        F.col("turn").alias(turn),
        F.col("role").alias(role),
        F.coalesce("own", F.lit("")).alias(text),
        "parent_turn",
        F.coalesce("root_turn", "turn").alias("root_turn"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )
