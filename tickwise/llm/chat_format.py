"""Format conversations as training text with a loss mask, in Spark expressions alone.

Turns are collected per conversation, sorted, and neighbours of one role merged
into a message. A text with all its marks looks like this:

    <|message|>user<|text|>Hello<|text|>Are you there?<|end|><|message|>assistant<|text|>Yes.<|end|>

Each turn keeps its own ``<|text|>`` mark, so merging loses nothing. Marks that
occur in a role or text are escaped with a backslash (``<\\|``) and can be
restored exactly.

The loss mask lists, for every piece of text that starts at a mark, how many
characters to skip and how many then bear loss: those of assistant texts.

A null role or text counts as empty. Turns with equal numbers are ordered by role
and text, and a null number comes first. Rows without a conv_id form one
conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNT_ROLE = "assistant"
MESSAGE, TEXT, END = "<|message|>", "<|text|>", "<|end|>"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _restored(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def formatted_conversations(turns: DataFrame, learnt_role: str = LEARNT_ROLE) -> DataFrame:
    """conv_id, formatted and loss_mask (array of skip and keep) for each conversation of ``turns``.

    A conversation is one text, so its turns meet in one row; nothing else has to.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    # Where the role changes, a message starts; it ends where the next one starts.
    changes = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    messages = F.transform("starts", lambda start, k: F.struct(
        F.get("turns", start)["role"].alias("role"),
        F.transform(F.slice("turns", start + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - start), lambda t: _escaped(t["text"])).alias("texts")))
    whole = F.array_join(F.transform("messages", lambda m: F.concat(
        F.lit(MESSAGE), _escaped(m["role"]), F.lit(TEXT), F.array_join(m["texts"], TEXT), F.lit(END))), "")

    def piece(skip: Column, keep: Column) -> Column:
        return F.struct(skip.cast("int").alias("skip"), keep.cast("int").alias("keep"))

    def pieces(m: Column) -> Column:
        learnt = m["role"] == learnt_role
        texts = F.transform(m["texts"], lambda t: piece(len(TEXT) + F.when(learnt, 0).otherwise(F.length(t)), F.when(learnt, F.length(t)).otherwise(0)))
        return F.concat(F.array(piece(len(MESSAGE) + F.length(_escaped(m["role"])), F.lit(0))), texts, F.array(piece(F.lit(len(END)), F.lit(0))))

    return (collected.withColumn("starts", changes).withColumn("messages", messages)
            .select("conv_id", whole.alias("formatted"), F.flatten(F.transform("messages", pieces)).alias("loss_mask")))


def turns_of(formatted: str) -> Column:
    """The turns (role and text) that a formatted conversation holds."""
    messages = F.filter(F.split(formatted, r"<\|message\|>"), lambda m: m != "")
    parts = lambda m: F.split(F.regexp_replace(m, r"<\|end\|>$", ""), r"<\|text\|>")
    return F.flatten(F.transform(messages, lambda m: F.transform(F.slice(parts(m), 2, F.size(parts(m)) - 1), lambda t: F.struct(
        _restored(F.substring_index(m, TEXT, 1)).alias("role"), _restored(t).alias("text")))))


def learnt_text(formatted: str, loss_mask: str) -> Column:
    """All text under the loss mask, restored and joined."""
    pieces = F.split(formatted, r"(?=<\|)")
    return F.array_join(F.zip_with(pieces, loss_mask, lambda p, m: _restored(F.substr(p, m["skip"] + 1, m["keep"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and describe what can be read back from the result."""
    out = formatted_conversations(turns).withColumn("turns", turns_of("formatted")).withColumn("learnt", learnt_text("formatted", "loss_mask"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                      F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                      F.length("formatted").cast("long").alias("formatted_chars"))
