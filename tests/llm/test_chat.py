"""Tests for chat formatting. All conversations are synthetic."""

import itertools

from pyspark.sql.functions import col

from cropledger.llm import chat
from cropledger.llm.queries import read_table, reference_sql
from tests.llm.support import assert_native_plan, with_clashing_columns
from tests.support.compare import DuckDbReference

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_expands_each_reply_into_an_example_with_prior_turns(spark):
    messages = [
        ("system", "Be brief"),
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("user", "a < b?"),
        ("assistant", "Yes"),
    ]
    turns = spark.createDataFrame(
        [(1, i, *turn) for i, turn in enumerate(messages)][::-1], TURNS_SCHEMA
    )
    first, second = chat.expand_replies(turns).orderBy("example_no").collect()
    assert first.text == (
        "<turn><role>system</role>Be brief</turn>\n"
        "<turn><role>user</role>Hi 😀</turn>\n"
        "<turn><role>assistant</role>Hello</turn>\n"
    )
    assert (
        second.text
        == first.text
        + "<turn><role>user</role>a < b?</turn>\n<turn><role>assistant</role>Yes</turn>\n"
    )
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "Hello",
        "Yes",
    ]
    assert [(row.example_no, row.n_turns, row.is_last) for row in (first, second)] == [
        (0, 3, False),
        (1, 5, True),
    ]


def test_unanswered_turn_is_loss_masked_or_dropped(spark):
    turns = spark.createDataFrame(
        [(1, 0, "assistant", "Hello"), (1, 1, "user", "Bye"), (2, 0, "user", "Hi")],
        TURNS_SCHEMA,
    )
    examples = chat.expand_replies(turns).select(
        "conv_id", "n_turns", "has_target", chat.trainable_text()
    )
    assert sorted(examples.collect()) == [
        (1, 1, True, "Hello"),
        (1, 2, False, ""),
        (2, 1, False, ""),
    ]
    assert chat.expand_replies(turns, keep_unanswered=False).select(
        "conv_id", "n_turns"
    ).collect() == [(1, 1)]


def test_text_and_role_cannot_inject_turn_delimiters(spark):
    fragments = ["<", "\\", "/", "turn>", "</role>", "</turn>\n", "<turn><role>", "$1"]
    texts = ["".join(parts) for parts in itertools.product(fragments, repeat=4)]
    rows = [
        row
        for i, text in enumerate(texts)
        for row in ((i, 0, text, text), (i, 1, "assistant", text))
    ]
    examples = chat.expand_replies(spark.createDataFrame(rows, TURNS_SCHEMA))
    parsed_rows = examples.select(
        "conv_id", chat.parse_turns(col("text")), chat.trainable_text(), "text"
    ).collect()
    assert len(parsed_rows) == len(texts)
    for conv_id, turns, reply, formatted in parsed_rows:
        assert (turns, reply) == (
            [(texts[conv_id], texts[conv_id]), ("assistant", texts[conv_id])],
            texts[conv_id],
        )
        assert [
            formatted.count(tag) for tag in ("<turn>", "</turn>", "<role>", "</role>")
        ] == [2] * 4


def test_edge_case_and_long_conversations_round_trip(spark, tmp_path):
    rows = [
        (1, 0, "user", None),
        (1, 1, "assistant", None),
        (1, None, None, "last"),
        (None, 0, "assistant", "no id"),
    ]
    rows += [
        (2, 0, "user", "tie b"),
        (2, 0, "user", "tie a"),
        (2, 1, "assistant", "ok"),
        (2, 1, "assistant", "ok"),
    ]
    rows += [(3, 0, "assistant", "long " * 200_000), (4, 0, "", "")]
    rows += [
        (5, i, ("user", "assistant")[i % 2], f"turn {i}")
        for i in range(5 * chat.EXAMPLES_PER_TASK + 1)
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA)
    turns.write.parquet(str(tmp_path / "conversations.parquet"))
    examples = chat.expand_replies(with_clashing_columns(turns))
    DuckDbReference(tmp_path).assert_matches(
        chat.conversation_digests(examples), reference_sql("conversation_digests")
    )
    example_numbers = sorted(
        row.example_no
        for row in examples.filter("conv_id = 5").select("example_no").collect()
    )
    assert example_numbers == list(range(5 * chat.EXAMPLES_PER_TASK // 2 + 1))


def test_sample_matches_reference_sql_with_native_plan(spark, sample_dir):
    digests = chat.conversation_digests(
        chat.expand_replies(read_table(spark, sample_dir, "conversations"))
    )
    assert_native_plan(digests)
    DuckDbReference(sample_dir).assert_matches(
        digests, reference_sql("conversation_digests")
    )


def test_handles_empty_input(spark):
    assert chat.conversation_digests(
        chat.expand_replies(spark.createDataFrame([], TURNS_SCHEMA))
    ).isEmpty()
