"""Training texts from chat logs: events folded into final messages, then one template.

A log holds what happened, not what the conversation became: replies arrive in streamed
parts, messages are edited, answers are asked for again. The events of a conversation are
ordered by sequence number, and those that later events undo drop out; the rest joins up
to its messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
OPEN, CLOSE = "<s>", "</s>"
# Control strings of common chat formats. Inside texts each gets a backslash after its
# first character; strings that have backslashes there already get one more.
CONTROL = r"(s>|INST\]|SYS>>)"


def escape(text: Column) -> Column:
    """A text in which no control string is left."""
    return F.regexp_replace(text, rf"(<<?|\[)(\\*+)(/?){CONTROL}", r"$1$2\\$3$4")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"(<<?|\[)\\(\\*+)(/?){CONTROL}", r"$1$2$3$4")


def turns_as_events(turns: DataFrame) -> DataFrame:
    """A finished conversation table (conv_id, turn, role, text) as a log in which every row
    is one message, in the order of its turn; rows that share a turn stay apart."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    nth = F.row_number().over(order).cast("bigint")
    return turns.select("conv_id", nth.alias("seq"), nth.alias("message"),
                        F.lit(DELTA).alias("kind"), "role", "text")


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, messages) with the messages as they stand after all events, in order.

    ``events`` has conv_id, seq, message (a number that grows along the conversation), kind,
    role and text. A "delta" appends to its message, an "edit" replaces it, a "regenerate"
    starts it again and discards all later messages. Null texts and roles are empty, a null
    kind is a delta; events without a conversation id form one conversation. Events that
    repeat a sequence number apply in the order of their text.
    """
    later = (Window.partitionBy("conv_id").orderBy(F.desc("seq"), F.desc("text"))
             .rowsBetween(Window.unboundedPreceding, -1))
    same = (Window.partitionBy("conv_id", "message").orderBy(F.desc("seq"), F.desc("text"))
            .rowsBetween(Window.unboundedPreceding, -1))
    kept = (events.select("conv_id", "seq", "message", F.coalesce("kind", F.lit(DELTA)).alias("kind"),
                          F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("back_to", F.min(F.when(F.col("kind") == REGENERATE, F.col("message"))).over(later))
            .withColumn("renewed", F.max(F.col("kind").isin(EDIT, REGENERATE)).over(same))
            .where("not coalesce(back_to < message, false) and not coalesce(renewed, false)"))
    parts = F.sort_array(F.collect_list(F.struct("seq", "text", "role")))
    return (kept.groupBy("conv_id", "message").agg(parts.alias("p"))
            .select("conv_id", "message", F.element_at("p.role", 1).alias("role"),
                    F.array_join("p.text", "").alias("text"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("message", "role", "text")))
                                    .alias("messages")))


def render(conversations: DataFrame) -> DataFrame:
    """(conv_id, formatted, segments): each turn as ``<s>role``, a line feed, its text and
    ``</s>``. ``segments`` is the same string in pieces, with ``loss`` on the assistant's
    texts only, so a trainer masks by piece and counts no characters."""
    def head(role: Column) -> Column:
        return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("messages", lambda m: F.array(
        piece(F.concat(F.lit(OPEN), head(m["role"]), F.lit("\n")), F.lit(False)),
        piece(escape(m["text"]), m["role"] == "assistant"),
        piece(F.lit(CLOSE), F.lit(False)))))
    return (conversations.select("conv_id", segments.alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation."""
    def role(head: Column) -> Column:
        plain = F.transform(F.split(head, r"\\\\"), lambda p: F.replace(p, F.lit("\\n"), F.lit("\n")))
        return unescape(F.array_join(plain, "\\"))

    turns = F.regexp_extract_all(formatted, F.lit(f"(?s){OPEN}(.*?){CLOSE}"), 1)
    return F.transform(turns, lambda t: F.struct(
        role(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.substr(t, F.instr(t, "\n") + 1)).alias("text")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them: turns, the text under the
    loss mask, and sizes, as digests to compare with the source."""
    read = render(final_messages(turns_as_events(turns))).select(
        "conv_id", "formatted", parse(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                 lambda s: unescape(s["text"])), "").alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(told, 256).alias("turns_sha256"),
                       F.length("loss").cast("bigint").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
