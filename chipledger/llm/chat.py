"""Render each conversation once per participant, with that participant as the assistant.

The other participants become named users, and the loss mask covers only the assistant's turns.
A conversation with n participants therefore yields n training examples.

Turns are shuffled once, by conversation. Each example is a single value, so a task holds no more
than its own output; conversations too long for that can be split into parts. Only built-in
functions are used.
"""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chipledger.llm.corpus import CONVERSATIONS, null_to_empty
from chipledger.operators.grouping import with_group_aggregates
from chipledger.operators.ordering import with_group_row_number
from chipledger.sources.tables import read_verified


class ChatTemplate(NamedTuple):
    """Turn format: `opening`, role, `naming` and name (users only), `separator`, text, `closing`."""

    opening: str = "<|im_start|>"
    naming: str = " name="
    separator: str = "\n"
    closing: str = "<|im_end|>\n"


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Build one training example per `conv_id`, `participant` and `part`.

    `turns` has the columns `conv_id`, `turn`, `role` and `text`, and `speaker` names the column
    that identifies participants. Turns with the role `system` have no speaker and are rendered for
    every participant. Each example has the rendered `text`, `n_turns` and a loss mask. `loss_spans`
    holds zero-based [`start`, `stop`) code point ranges covering the participant's text and closing
    delimiter, and `loss_chars` is their total length. Text is rendered verbatim, except that the
    first character of an embedded template delimiter becomes `_` to prevent turn injection.

    A conversation is rendered whole, as part 0, unless it is split every `turns_per_part` turns.
    Each part repeats the earlier system turns and is rendered only for its own speakers.

    Null text is treated as empty, and a null speaker as `unknown`. Null turn numbers sort first,
    ties are broken by speaker and text, and rows are deduplicated. Rows with a null `conv_id` are
    dropped. Empty input and conversations with only system turns produce no rows.
    """
    speaker_name = F.coalesce(F.col(speaker).cast("string"), F.lit("unknown"))
    valid_turns = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.when(~F.col("role").eqNullSafe("system"), speaker_name).alias("speaker"),
        null_to_empty("text").alias("text"),
    )
    if turns_per_part is None:
        parts = (
            valid_turns.repartition("conv_id")
            .distinct()
            .withColumn("part", F.lit(0).cast("bigint"))
        )
    else:
        parts = _split_into_parts(valid_turns, turns_per_part)
    speakers = F.collect_set("speaker").over(Window.partitionBy("conv_id", "part"))
    exploded = parts.withColumn("speakers", speakers).withColumn(
        "participant", F.explode("speakers")
    )
    return _build_examples(_render_turns(exploded, template))


def _split_into_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Assign each distinct turn to a `part`, and copy system turns into all later parts."""
    if part_size < 1:
        raise ValueError("turns_per_part must be positive")
    ranked = with_group_row_number(
        turns, "rank", ["conv_id"], ["turn", "speaker", "text"]
    )
    with_part = ranked.withColumn("part", F.expr(f"(rank - 1) DIV {part_size:d}"))
    target_parts = F.expr("sequence(part, if(speaker IS NULL, last_part, part))")
    with_last_part = with_group_aggregates(
        with_part, ["conv_id"], {"last_part": F.max("part")}, ["part"]
    )
    return with_last_part.withColumn("part", F.explode(target_parts))


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add each turn's `header` and `body`, rendering its `participant` as the assistant."""
    is_assistant = F.col("speaker").eqNullSafe(F.col("participant"))
    # Sanitize the name so it cannot terminate the header or inject a delimiter.
    name = F.regexp_replace("speaker", r"[^\p{L}\p{M}\p{N}.@-]", "_")
    delimiters = [
        re.escape(token.strip()) for token in (template.opening, template.closing)
    ]
    content = F.col("text")
    if any(delimiters):
        content = F.regexp_replace(
            content, f"(?={'|'.join(filter(None, delimiters))}).", "_"
        )
    role = (
        F.when(is_assistant, "assistant")
        .when(F.col("speaker").isNull(), "system")
        .otherwise(F.concat(F.lit(f"user{template.naming}"), name))
    )
    return turns.withColumns(
        {
            "own": is_assistant,
            "header": F.concat(
                F.lit(template.opening), role, F.lit(template.separator)
            ),
            "body": F.concat(content, F.lit(template.closing)),
        }
    )


def _build_examples(turns: DataFrame) -> DataFrame:
    keys = ["conv_id", "participant", "part"]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("turn", "speaker", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    span = F.struct((F.col("stop") - F.length("body")).alias("start"), "stop")
    rendered_turns = F.collect_list(
        F.struct("stop", F.concat("header", "body").alias("piece"))
    )
    return (
        turns.withColumn(
            "stop", F.sum(F.length("header") + F.length("body")).over(running_window)
        )
        .groupBy(*keys)
        .agg(
            F.array_join(F.sort_array(rendered_turns)["piece"], "").alias("text"),
            F.count("*").alias("n_turns"),
            F.sort_array(F.collect_list(F.when(F.col("own"), span))).alias(
                "loss_spans"
            ),
            F.sum(F.when(F.col("own"), F.length("body")).otherwise(0)).alias(
                "loss_chars"
            ),
        )
    )


def format_conversations(
    spark: SparkSession,
    data_dir: str,
    speaker: str = "role",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Convert each conversation into one loss-masked training example per speaker.

    `speaker` may name an additional string column that identifies each turn's speaker.
    """
    extra_columns = {} if speaker in CONVERSATIONS.columns else {speaker: StringType()}
    turns = read_verified(spark, data_dir, CONVERSATIONS.extended(**extra_columns))
    return rotate_perspectives(turns, speaker, turns_per_part=turns_per_part)
