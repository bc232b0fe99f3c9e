r"""Chat training examples: one for each assistant turn.

An example holds all turns up to the reply it trains on, and a mask under which
lies that reply's text alone.  The template is::

    <|im_start|>role
    text<|im_end|>

Inside roles and texts a backslash goes before each backslash and into each
``<|``, so no text can open or close a turn, and ``read_back`` restores them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """(conv_id, n_turns, text, loss_start, loss_chars) for every reply.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns go by number, null first, ties by role and text; repeated rows are
    turns of their own.  Null roles and texts count as empty.  The mask is
    ``loss_chars`` code points from offset ``loss_start``.  Where turns follow
    the last reply, or there is none, one more row has the whole conversation
    as context and an empty mask, so no turn is lost.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    safe_role = F.replace(escape(role), F.lit("\n"), F.lit("\\\n"))
    turn = F.struct("turn", role.alias("role"), text.alias("text"), safe_role.alias("safe_role"), escape(text).alias("reply"))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: (F.element_at("turns", i)["role"] == trained_role) | (i == last))
    line = lambda t: F.concat(F.lit(OPEN), t["safe_role"], F.lit("\n"), t["reply"], F.lit(CLOSE))
    examples = conversations.select("conv_id", "turns", F.explode(ends).alias("n_turns")).select(
        "conv_id",
        "n_turns",
        F.array_join(F.transform(F.slice("turns", 1, F.col("n_turns")), line), "").alias("text"),
        F.element_at("turns", F.col("n_turns")).alias("target"),
    )
    loss = F.when(F.col("target.role") == trained_role, F.length("target.reply")).otherwise(0)
    return examples.select("conv_id", "n_turns", "text", (F.length("text") - len(CLOSE) - loss).alias("loss_start"), loss.alias("loss_chars"))


def read_back(examples: DataFrame) -> DataFrame:
    """(conv_id, turns, replies, formatted_chars), parsed from formatted examples.

    ``turns`` lists role and text of the whole conversation, ``replies`` the
    unescaped texts under the masks in order.
    """
    masked = F.substring("text", F.col("loss_start") + 1, F.col("loss_chars"))
    by_conversation = examples.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("longest"),
        F.sort_array(F.collect_list(F.struct("n_turns", "loss_chars", unescape(masked).alias("reply")))).alias("examples"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    parts = F.slice(F.split("longest", r"<\|im_start\|>"), 2, F.size(F.split("longest", r"<\|im_start\|>")))
    safe_role = lambda part: F.regexp_extract(part, r"(?s)^((?:\\.|[^\\\n])*)\n", 1)

    def turn(part: Column) -> Column:
        start = F.length(safe_role(part)) + 2
        text = F.substring(part, start, F.length(part) - start + 1 - len(CLOSE))
        return F.struct(unescape(safe_role(part)).alias("role"), unescape(text).alias("text"))

    return by_conversation.select(
        "conv_id", F.transform(parts, turn).alias("turns"), F.transform("examples", lambda e: e["reply"]).alias("replies"), "formatted_chars"
    )
