"""Build per-speaker training examples from multi-party conversations.

Each conversation is rendered in ChatML once per participant, with that speaker as the assistant and
the others as named users. The loss mask covers only that speaker's turns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.frames import prefix_scan, to_valid_utf8
from lakeprep.operators.joins import lookup
from lakeprep.operators.windows import with_running_total
from lakeprep.sources.scratch import materialize

# ChatML special tokens.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Longer conversations are split into consecutive parts so that no row or task holds a whole one.
PART_CHARACTERS = 1 << 18

_MARKUP_CHARACTERS = len(f"{TURN_START}user name=\n{TURN_END}\n")


def render_per_speaker(
    turns_df: DataFrame,
    speaker_col: str = "role",
    system_role: str = "system",
    part_characters: int = PART_CHARACTERS,
) -> DataFrame:
    """Render each conversation in ChatML once per participant.

    Expects the columns ``conv_id``, ``turn``, ``text`` and the one named by ``speaker_col``.
    Returns ``conv_id``, ``perspective``, ``part``, ``n_turns``, the rendered ``text`` and the loss
    mask ``loss_spans``: the ``start`` and exclusive ``end`` offsets, in code points, of each of the
    speaker's messages including its end token. Turns that start in the same ``part_characters``
    interval form a part, so most conversations have only part 0. Concatenating the parts in order
    gives the full conversation.

    The ``system_role`` speaker keeps the system role and a null speaker is an unnamed user. Neither
    gets a perspective, so a conversation with no other speakers produces no rows. Null text is
    treated as empty, and rows with a null ``conv_id`` form one conversation. Null turn numbers sort
    last, ties are broken by speaker and text hash, and duplicate rows are kept. To prevent turn
    injection, names are URL-encoded and special tokens in messages are escaped with a backslash.
    """
    speaker = F.col(speaker_col).cast("string")
    message = _sanitize_special_tokens(to_valid_utf8())
    turns_df = turns_df.select(
        "conv_id", "turn", speaker.alias("speaker"), message.alias("message")
    )
    turns_df = turns_df.withColumn("size", F.length("message") + _MARKUP_CHARACTERS)
    totals_df = turns_df.groupBy("conv_id").agg(F.sum("size").alias("total"))
    oversized_df = materialize(totals_df.filter(F.col("total") > part_characters))
    joined_df = lookup(turns_df, oversized_df, ["conv_id"])

    examples_df = _as_wholes(joined_df.filter("total IS NULL"), system_role)
    if not oversized_df.isEmpty():
        split_df = _split_conversations(
            joined_df.filter("total IS NOT NULL"), system_role, part_characters
        )
        examples_df = examples_df.unionByName(split_df)
    return _render_examples(examples_df, system_role)


def _sanitize_special_tokens(text: Column) -> Column:
    for token in (TURN_START, TURN_END):
        text = F.replace(text, F.lit(token), F.lit(token.replace("<|", "<\\|")))
    return text


def _turn_sort_keys() -> list[Column]:
    return [F.isnull("turn"), F.col("turn"), F.col("speaker"), F.xxhash64("message")]


def _collect_turns(turns_df: DataFrame, part: Column) -> DataFrame:
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(*_turn_sort_keys(), "message"))
    ).alias("turns")
    return turns_df.groupBy("conv_id", part.cast("long").alias("part")).agg(
        sorted_turns
    )


def _as_wholes(turns_df: DataFrame, system_role: str) -> DataFrame:
    """Collect single-part conversations in one shuffle and explode them by participant."""
    participants = F.array_distinct(
        F.filter("turns.speaker", lambda name: name != system_role)
    )
    return _collect_turns(turns_df, F.lit(0)).withColumn(
        "perspective", F.explode(participants)
    )


def _split_conversations(
    turns_df: DataFrame, system_role: str, part_characters: int
) -> DataFrame:
    cumulative_df = with_running_total(turns_df, ["conv_id"], _turn_sort_keys(), "size")
    parts_df = _collect_turns(
        cumulative_df, F.expr(f"(running_total - size) DIV {part_characters}")
    )
    participants_df = (
        turns_df.filter(F.col("speaker") != system_role)
        .select("conv_id", "speaker")
        .distinct()
    )
    joined_df = lookup(
        parts_df, participants_df.toDF("conv_id", "perspective"), ["conv_id"]
    )
    return joined_df.filter("perspective IS NOT NULL")


def _render_examples(examples_df: DataFrame, system_role: str) -> DataFrame:
    """Replace ``turns`` with the rendered text and loss mask for each row's ``perspective``."""

    def is_assistant_turn(turn: Column) -> Column:
        return turn["speaker"] == F.col("perspective")

    def render_turn(turn: Column) -> Column:
        role = (
            F.when(is_assistant_turn(turn), "assistant")
            .when(turn["speaker"] == system_role, "system")
            .otherwise(
                F.concat_ws(" name=", F.lit("user"), F.url_encode(turn["speaker"]))
            )
        )
        header = F.concat(F.lit(TURN_START), role, F.lit("\n"))
        return F.concat(header, turn["message"], F.lit(f"{TURN_END}\n"))

    def get_loss_span(turn: Column, next_start: Column) -> Column:
        end = next_start - 1
        start = end - F.length(turn["message"]) - len(TURN_END)
        return F.when(
            is_assistant_turn(turn), F.struct(start.alias("start"), end.alias("end"))
        )

    next_starts = prefix_scan(F.transform("pieces", F.length), lambda a, b: a + b)
    return examples_df.withColumn("pieces", F.transform("turns", render_turn)).select(
        "conv_id",
        "perspective",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join("pieces", "").alias("text"),
        F.array_compact(F.zip_with("turns", next_starts, get_loss_span)).alias(
            "loss_spans"
        ),
    )
