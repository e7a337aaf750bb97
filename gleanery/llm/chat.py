"""Convert multi-party conversations into training examples, one per participant's perspective.

The participant becomes the assistant, everyone else becomes a named user, and the loss mask covers
the participant's messages. Implemented entirely in Spark SQL; message text is shuffled once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gleanery.operators.joins import lookup, measured_lookup
from gleanery.workspace import materialize_as_parquet

MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"

_SPAN_BITS = 16


def _escape_special_tokens(text: Column) -> Column:
    """Escape substrings that would be parsed as ChatML start or end tokens."""
    return replace(text, lit("<|im_"), lit("<| im_"))


def _with_preceding_count(turn_counts: DataFrame, bits: int = 64) -> DataFrame:
    """Add `before`: the sum of `count` over the conversation's earlier turns, with nulls first.

    The prefix sum is computed within buckets of turn numbers, then recursively over the bucket
    totals. This bounds each window partition by the bucket width, however the turns are numbered.
    """
    is_top_level = bits <= _SPAN_BITS
    bucketed = turn_counts.withColumn(
        "span", lit(0) if is_top_level else shiftright("turn", _SPAN_BITS)
    )
    running_total = F.sum("count").over(
        Window.partitionBy("conv_id", "span").orderBy("turn")
    )
    local_sums = bucketed.withColumn("before", running_total - col("count"))
    if is_top_level:
        return local_sums.drop("span")
    bucket_totals = (
        bucketed.groupBy("conv_id", "span")
        .sum("count")
        .toDF("conv_id", "turn", "count")
    )
    bucket_offsets = _with_preceding_count(bucket_totals, bits - _SPAN_BITS).select(
        "conv_id", "turn", "before"
    )
    joined = lookup(
        local_sums, bucket_offsets.toDF("conv_id", "span", "ahead"), ["conv_id", "span"]
    )
    return joined.withColumn("before", col("before") + col("ahead")).drop(
        "span", "ahead"
    )


def _segment_conversations(messages: DataFrame, segment_size: int) -> DataFrame:
    """Split conversations into sorted arrays of `segment_size` distinct messages, plus a remainder.

    Turns are counted only for conversations longer than one segment. Messages that share a turn are
    hashed to positions within that turn's range, so ties make segment sizes approximate but do not
    cause skew.
    """
    content_hash = xxhash64("speaker", "text")
    long_conversations = materialize_as_parquet(
        messages.groupBy("conv_id").count().filter(col("count") > segment_size)
    )
    hashed = messages.select("conv_id", "turn", content_hash.alias("content"))
    deduplicated = measured_lookup(
        hashed, long_conversations, ["conv_id"], "left_semi"
    ).distinct()
    turn_offsets = materialize_as_parquet(
        _with_preceding_count(
            materialize_as_parquet(deduplicated.groupBy("conv_id", "turn").count())
        )
    )
    position = coalesce(col("before") + pmod(content_hash, "count"), lit(0))
    return (
        measured_lookup(messages, turn_offsets, ["conv_id", "turn"])
        .groupBy("conv_id", floor(position / segment_size).alias("part"))
        .agg(sort_array(collect_set(struct("turn", "speaker", "text"))).alias("said"))
    )


def _assign_role(message: Column) -> Column:
    """Return the message with its role assigned relative to the row's `perspective`."""
    speaker = message["speaker"]
    non_user_role = when(speaker == col("perspective"), "assistant").when(
        speaker == SYSTEM, SYSTEM
    )
    return struct(
        coalesce(non_user_role, lit("user")).alias("role"),
        when(non_user_role.isNull(), speaker).alias("name"),
        message["text"].alias("content"),
    )


def _render_message(message: Column) -> Column:
    name = concat(
        lit("name="),
        _escape_special_tokens(regexp_replace(message["name"], r"\s", "_")),
    )
    header = concat(
        lit(MESSAGE_START), concat_ws(" ", message["role"], name), lit("\n")
    )
    return concat(
        header, _escape_special_tokens(message["content"]), lit(f"{MESSAGE_END}\n")
    )


def _loss_mask(messages: Column, rendered: Column) -> Column:
    """Return the span of each assistant message's content, including its end token."""
    header_length = len(f"{MESSAGE_START}assistant\n")
    message_metadata = zip_with(
        messages,
        rendered,
        lambda m, r: struct(
            (m["role"] == "assistant").alias("own"), length(r).alias("length")
        ),
    )

    def accumulate_spans(acc: Column, metadata: Column) -> Column:
        next_offset = acc["offset"] + metadata["length"]
        span = struct(
            (acc["offset"] + header_length).alias("start"),
            (next_offset - 1).alias("end"),
        )
        spans = when(metadata["own"], array_append(acc["spans"], span))
        return struct(
            next_offset.alias("offset"), spans.otherwise(acc["spans"]).alias("spans")
        )

    acc_schema = (
        "struct<offset: bigint, spans: array<struct<start: bigint, end: bigint>>>"
    )
    return aggregate(
        message_metadata, struct(lit(0), array()).cast(acc_schema), accumulate_spans
    )["spans"]


def rotate_perspectives(
    conversations: DataFrame, speaker_column: str = "role", segment_turns: int = 512
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `text` and `speaker_column` once per participant.

    Returns `conv_id`, `first_turn`, `part`, `perspective`, `messages` (role, name, content), their
    ChatML `text`, and `loss_mask`: the spans of that text to train on, as end-exclusive code point
    offsets. A conversation with more than `segment_turns` messages is split into parts of that
    size, numbered from 0, each rendered for the participants who speak in it. No message is
    dropped. Turns are used only for ordering, so they may be any integers, such as timestamps.

    The speaker `system` keeps that role and is not a participant, so system messages alone produce
    no example. A null speaker becomes `unknown`, null text becomes empty, and rows with a null id
    form one conversation. Null turns sort first. Within a part, ties are broken by speaker and
    text. Exact duplicate messages are rendered once. Other columns are ignored.
    """
    messages = conversations.select(
        "conv_id",
        col("turn").cast("bigint"),
        coalesce(col(speaker_column).cast("string"), lit(UNKNOWN)).alias("speaker"),
        coalesce("text", lit("")).alias("text"),
    )
    participants = array_remove(array_distinct("said.speaker"), SYSTEM)
    return (
        _segment_conversations(messages, segment_turns)
        .withColumn("perspective", explode(participants))
        .withColumn("messages", transform("said", _assign_role))
        .withColumn("rendered", transform("messages", _render_message))
        .select(
            "conv_id",
            col("said")[0]["turn"].alias("first_turn"),
            "part",
            "perspective",
            "messages",
            array_join("rendered", "").alias("text"),
            _loss_mask(col("messages"), col("rendered")).alias("loss_mask"),
        )
    )
