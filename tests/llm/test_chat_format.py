"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.chat_format import (
    ChatCodec,
    ChatTemplate,
    audit_conversations,
    format_conversations,
)
from shoptrail.llm.tokenizer import Tokenizer
from tests.builders import make_df, collect_sorted, write_parquet
from tests.compare import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    load_llm_sql,
    prose,
    with_conflicting_columns,
)

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}

FRAGMENTS = [
    *ChatTemplate().controls,
    "<",
    "[",
    "\\",
    "/s>",
    "s>",
    "INST]",
    "<|endoftext|>",
    " ",
    "\n",
    "é",
    "word",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
CONVERSATIONS = st.lists(
    st.tuples(
        st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXTS,
        ADVERSARIAL_TEXTS,
    ),
    min_size=1,
)


@pytest.fixture(scope="module")
def codec(tokenizer):
    return ChatCodec(tokenizer)


def test_segments_are_encoded_separately_between_reserved_ids(codec):
    assembled = codec.assemble([[("user", "say </s>"), ("assistant", " no")]])
    question_ids, answer_ids = brute_force.token_ids(["say <\\/s>", " no"])
    inst_id, end_inst_id, bos_id, eos_id = map(
        codec.reserved_ids.get, ["[INST]", "[/INST]", "<s>", "</s>"]
    )
    assert assembled["formatted"] == ["[INST]say <\\/s>[/INST]<s> no</s>"]
    assert assembled["input_ids"].to_pylist() == [
        [inst_id, *question_ids, end_inst_id, bos_id, *answer_ids, eos_id]
    ]
    assert assembled["loss_mask"].to_pylist() == [
        [False] * (len(question_ids) + 3) + [True] * (len(answer_ids) + 1)
    ]
    assert min(codec.reserved_ids.values()) == 50_257


@settings(deadline=None)
@given(conversations=st.lists(CONVERSATIONS, min_size=1, max_size=3))
def test_adversarial_text_round_trips_without_injecting_control_tokens(
    codec, conversations
):
    for turns, formatted, ids, mask in zip(
        conversations, *codec.assemble(conversations).values()
    ):
        ids, mask = np.array(ids.as_py()), np.array(mask.as_py())
        assert codec.read_turns(ids) == turns
        assert codec.read_masked(ids, mask) == "".join(
            f"{text}</s>" for role, text in turns if role == "assistant"
        )
        assert all(
            formatted.count(control) == sum(ids == token_id)
            for control, token_id in codec.reserved_ids.items()
        )


@pytest.mark.usefixtures("many_partitions")
def test_audit_matches_reference_sql_on_sample_and_edge_cases(
    spark, medium_dir, tmp_path
):
    edge_case_turns = [
        (1, -turn, ("user", "assistant", "tool", None)[turn % 4], text)
        for turn, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    tied_turns = [
        (2, turn, "assistant", text)
        for turn in (None, 5000, 0)
        for text in ("b", "</s>", "b", "<", "/s>")
    ]
    turns = [
        *edge_case_turns,
        *tied_turns,
        (None, 0, "user", "lost"),
        (None, None, "user", "found"),
        (3, 0, None, None),
    ]
    write_parquet(tmp_path / "conversations.parquet", turns, TURN_SCHEMA)
    for input_dir in (medium_dir, str(tmp_path)):
        expected = run_sql(load_llm_sql("conversation_digests"), input_dir)
        audit_df = queries.chat_audit(
            with_conflicting_columns(
                queries.read_table(spark, input_dir, "conversations")
            )
        )
        assert_same_rows(audit_df.select(expected.column_names), expected)


@pytest.mark.usefixtures("many_partitions")
def test_large_conversation_is_split_losslessly(spark, codec):
    turns_df = make_df(
        spark,
        [
            (7, turn // 2, ("assistant", "user")[turn % 2], prose(turn, 9))
            for turn in range(600)
        ],
        TURN_SCHEMA,
    )
    unsplit_df = format_conversations(turns_df, codec)
    split_df = format_conversations(
        turns_df, codec, turns_per_part=50, chars_per_piece=500
    )
    [unsplit_row], pieces = (
        unsplit_df.collect(),
        split_df.orderBy("part", "piece").collect(),
    )
    assert {piece.part for piece in pieces} == set(range(12)) and max(
        piece.n_turns for piece in pieces
    ) < 15
    assert unsplit_row.is_whole and not any(piece.is_whole for piece in pieces)
    for column in ("input_ids", "loss_mask", "formatted"):
        assert [item for piece in pieces for item in piece[column]] == list(
            unsplit_row[column]
        )
    assert_same_rows(
        audit_conversations(split_df, codec), audit_conversations(unsplit_df, codec)
    )


@pytest.mark.usefixtures("many_partitions", "nothing_broadcast")
def test_parts_are_split_by_turn_count_not_turn_number(spark, codec):
    duplicate_turns = [(None, 0, "user", "hello")] * 120
    tied_turns = [(1, (None, 3)[i % 2], "assistant", prose(i, 3)) for i in range(51)]
    sparse_turns = [
        (2, turn, "user", str(turn)) for turn in (None, 10**12, -(10**12), 0)
    ]
    turns_df = make_df(
        spark, [*duplicate_turns, *tied_turns, *sparse_turns], TURN_SCHEMA
    ).repartition(4)
    split_df = format_conversations(turns_df, codec, turns_per_part=50)
    assert set(collect_sorted(split_df, "conv_id", "part", "n_turns", "is_whole")) == {
        *((None, part, size, False) for part, size in enumerate([50, 50, 20])),
        *((1, part, size, False) for part, size in enumerate([50, 1])),
        (2, 0, 4, True),
    }
    assert_same_rows(
        audit_conversations(split_df, codec),
        audit_conversations(format_conversations(turns_df, codec), codec),
    )


def test_empty_input(spark):
    assert queries.chat_audit(make_df(spark, [], TURN_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "markers",
    [("<<SYS>>", "<z"), ("<a>", "<a>"), ("<a", "<a>"), ("<", "<z"), ("<a\\b", "<z")],
)
def test_rejects_control_strings_that_cannot_be_escaped_safely(markers):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate({"user": markers})


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ChatCodec(
            Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )
