"""Convert conversations to training examples: one per assistant turn, with all earlier turns as context.

A turn is formatted as ``<turn><role>user</role>Hello</turn>`` followed by a newline. If one of those four
tags appears in a text or role, it is escaped with a backslash after its ``<``; all other text is unchanged.
This module uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lead,
    length,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from cropledger.execution import shuffle_partitions

TURN_START = "<turn><role>"
ROLE_END = "</role>"
TURN_END = "</turn>\n"
EXAMPLES_PER_TASK = 128

# Tags that already look escaped get an extra backslash so that escaping is reversible.
_TAG_LOOKAHEAD = r"(?=\\*/?(?:turn|role)>)"


def escape(text: Column) -> Column:
    return regexp_replace(text, "<" + _TAG_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\" + _TAG_LOOKAHEAD, "<")


def _build_transcripts(
    turns: DataFrame, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Return one row per conversation with its ``transcript`` and the ``cuts`` marking where each example ends."""
    role, text = (coalesce(col(name), lit("")) for name in ("role", "text"))
    cleaned = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    header = concat(lit(TURN_START), escape(col("role")), lit(ROLE_END))
    numbered = cleaned.select(
        "*",
        row_number().over(turn_window).alias("n_turns"),
        lead("role").over(turn_window).isNull().alias("is_last"),
    )
    rendered = numbered.select(
        "conv_id",
        "n_turns",
        "is_last",
        (col("role") == target_role).alias("has_target"),
        length(header).alias("head_chars"),
        concat(header, escape(col("text")), lit(TURN_END)).alias("rendered"),
    )
    with_offsets = rendered.withColumn(
        "end",
        F.sum(length("rendered"))
        .over(Window.partitionBy("conv_id").orderBy("n_turns"))
        .cast("int"),
    )
    loss_end = col("end") - len(TURN_END)
    loss_start = when(
        col("has_target"), col("end") - length("rendered") + col("head_chars")
    )
    cut_point = struct(
        "n_turns",
        "is_last",
        "has_target",
        "end",
        loss_start.otherwise(loss_end).alias("loss_start"),
        loss_end.alias("loss_end"),
    )
    is_example_end = col("has_target") | (col("is_last") & lit(keep_unanswered))
    return with_offsets.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("n_turns", "rendered")))["rendered"], ""
        ).alias("transcript"),
        sort_array(collect_list(when(is_example_end, cut_point))).alias("cuts"),
    )


def _split_long_transcripts(transcripts: DataFrame) -> DataFrame:
    """Chunk and repartition long conversations' cuts to avoid skew, as output size is quadratic in length."""
    is_long = size("cuts") > EXAMPLES_PER_TASK
    chunk_starts = explode(sequence(lit(0), size("cuts") - 1, lit(EXAMPLES_PER_TASK)))
    chunks = (
        transcripts.filter(is_long)
        .withColumn("first_cut", chunk_starts)
        .withColumn("cuts", F.slice("cuts", col("first_cut") + 1, EXAMPLES_PER_TASK))
        .repartition(
            shuffle_partitions(transcripts.sparkSession), "conv_id", "first_cut"
        )
    )
    return (
        transcripts.filter(~is_long).withColumn("first_cut", lit(0)).unionByName(chunks)
    )


def expand_replies(
    turns: DataFrame, *, target_role: str = "assistant", keep_unanswered: bool = True
) -> DataFrame:
    """Build one training example per ``target_role`` turn from ``(conv_id, turn, role, text)`` rows.

    Returns ``conv_id``, ``example_no`` (zero-based), ``n_turns``, the formatted ``text`` up to and including
    the reply, and the loss mask: the zero-based code point range ``[loss_start, loss_end)``, which covers
    exactly the reply. ``is_last`` marks an example that reaches the end of its conversation.

    With ``keep_unanswered``, a conversation that doesn't end in a reply gets an extra example, with
    ``has_target`` false and an empty mask, so that no turn is dropped.

    A null role or text is treated as an empty string. Turns are ordered by ``turn`` with nulls last, with
    ties broken by role and text. Duplicate rows are separate turns, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces no examples. Texts are shuffled
    once. Each conversation must fit in one Spark string, since its last example contains all of it.
    """
    transcripts = _split_long_transcripts(
        _build_transcripts(turns, target_role, keep_unanswered)
    )
    cuts = transcripts.select(
        "conv_id", "transcript", "first_cut", posexplode("cuts").alias("cut_no", "cut")
    )
    return cuts.selectExpr(
        "conv_id",
        "first_cut + cut_no AS example_no",
        "cut.n_turns",
        "left(transcript, cut.end) AS text",
        "cut.loss_start",
        "cut.loss_end",
        "cut.has_target",
        "cut.is_last",
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example back into its original ``(role, text)`` turns."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(TURN_START) + 1)), ROLE_END, 2)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(text, TURN_END), ""), parse_turn)


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(expr("substring(text, loss_start + 1, loss_end - loss_start)"))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Parse examples and compute per-conversation checksums to verify that formatting lost or leaked no text.

    ``turns_sha256`` hashes the role and text, each followed by a newline, of every turn in the last example.
    ``loss_chars`` and ``loss_sha256`` cover the trainable texts of all examples in order, and
    ``formatted_chars`` is the total length of all examples.
    """
    parsed = examples.select(
        "conv_id",
        "example_no",
        length("text").alias("chars"),
        trainable_text().alias("reply"),
        when(col("is_last"), parse_turns(col("text"))).alias("turns"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    replies = array_join(
        sort_array(collect_list(struct("example_no", "reply")))["reply"], ""
    )
    return parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        F.sum(length("reply")).alias("loss_chars"),
        sha2(replies, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
