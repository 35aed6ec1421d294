"""Chat transcripts as training text, once from every participant's point of view.

For each participant, the dialogue is written with that speaker as the assistant and everybody
else as a named user. Only the assistant's words are to be learned; their places are returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns per row of a rendering: long dialogues continue in further parts.
PART_TURNS = 256
ASSISTANT_HEAD = "<|assistant|>\n"
SYSTEM_HEAD = "<|system|>\n"
TURN_END = "<|end|>\n"
#: Roles that set the scene and take no turn of their own.
SYSTEM_ROLES = ("system",)


def _user_head(role: Column) -> Column:
    return F.concat(F.lit("<|user name="), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"))


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """(conv_id, participant, part, text, learned) from ``turns`` (conv_id, turn, role, text).

    ``learned`` holds the (start, end) character spans of ``text`` to train on: the participant's
    own words and the end mark. Each row renders ``part_turns`` turn numbers; the parts of a
    dialogue in order are its whole rendering, so no dialogue is gathered into one row. Turns
    with equal numbers are ordered by role and text, those without a number come first, in a part
    of their own. A null text is empty, a null role speaks as the user ``unknown`` and is no
    participant; dialogues without participants give no rows.
    """
    named = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"),
                         F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).cast("long").alias("part"))
    is_system = F.coalesce(F.col("role").isin(*SYSTEM_ROLES), F.lit(False))
    participants = (named.where(F.col("role").isNotNull() & ~is_system)
                    .select("conv_id", F.col("role").alias("participant")).distinct())
    own = F.coalesce(F.col("role") == F.col("participant"), F.lit(False))
    head = F.when(is_system, SYSTEM_HEAD).when(own, ASSISTANT_HEAD).otherwise(_user_head(F.col("role")))
    rendered = (named.join(participants, "conv_id")
                .groupBy("conv_id", "participant", "part")
                .agg(F.sort_array(F.collect_list(F.struct(
                    "turn", "role", "text", head.alias("head"), own.alias("own")))).alias("turns")))
    size = "length(turn.head) + length(turn.text) + length(:end)".replace(":end", f"'{TURN_END}'")
    spans = F.expr(f"""
        aggregate(turns, struct(0 as at, cast(array() as array<struct<start:int,end:int>>) as learned),
            (state, turn) -> named_struct(
                'at', state.at + {size},
                'learned', if(turn.own, array_append(state.learned, named_struct(
                    'start', state.at + length(turn.head), 'end', state.at + {size})), state.learned)),
            state -> state.learned)""")
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(TURN_END))), "")
    return rendered.select("conv_id", "participant", "part", text.alias("text"), spans.alias("learned"))
