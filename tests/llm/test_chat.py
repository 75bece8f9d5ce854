"""Tests that formatted conversations round-trip losslessly. All turns are synthetic."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import create_df, prose
from tests.support.compare import assert_rows_equal
from tillroll.llm.chat import ChatCodec, ChatTemplate, format_conversations
from tillroll.llm.chat_audit import digest_conversations

CONTROL_TOKEN_TEXTS = st.lists(
    st.sampled_from(["<", "[", "\\", "/s>", "s>", "INST]", "/INST]", "</s>", " é😀\n"])
).map("".join)


@pytest.fixture(scope="module")
def codec():
    return ChatCodec()


def create_turns_df(spark, rows):
    return create_df(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


@settings(deadline=None)
@given(
    turns=st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | CONTROL_TOKEN_TEXTS,
            CONTROL_TOKEN_TEXTS,
        ),
        min_size=1,
    )
)
def test_arbitrary_turns_round_trip(codec, turns):
    roles, texts = (np.array(column, object) for column in zip(*turns))
    token_ids, loss_mask, _ = codec.assemble(roles, texts, np.arange(len(turns)) == 0)
    assert list(codec.read_turns(token_ids)) == turns
    assert codec.read_trained(token_ids, loss_mask) == "".join(
        text for role, text in turns if role == "assistant"
    )
    assert not loss_mask[token_ids >= codec.first_reserved].any()
    rendered = codec.encoding.decode(token_ids.tolist())
    assert all(
        rendered.count(token) == np.sum(token_ids == token_id)
        for token, token_id in codec.reserved.items()
    )


def test_renders_template_and_includes_end_token_in_loss_mask(spark):
    codec = ChatCodec(template=ChatTemplate(train_on_end=True))
    rows = [
        (1, 2, "assistant", "No."),
        (1, 1, "user", "Say </s>"),
        (1, 3, "tool", "42"),
    ]
    (row,) = format_conversations(create_turns_df(spark, rows), codec).collect()
    assert (
        row.text == r"<s>[INST]Say <\/s>[/INST][RESP]No.</s>[ROLE]tool[/ROLE]42[/TURN]"
    )
    assert (
        codec.encoding.decode(np.array(row.token_ids)[row.loss_mask].tolist())
        == "No.</s>"
    )


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="first character"):
        ChatCodec(template=ChatTemplate(begin="<<s>>"))


def test_handles_edge_cases_and_multipart_conversation(spark, codec, as_if_large):
    conversations = {
        1: [
            (0, "user", None),
            (1, None, "who"),
            (2, "assistant", ""),
            (None, "assistant", "last"),
        ],
        2: [
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (0, "user", "a"),
        ],
        3: [
            (0, "user", " " * 100_000 + "x" * 30_000),
            (1, "assistant", prose("long", 100_000)),
        ],
        4: [
            (turn, ["user", "assistant"][turn % 2], prose(turn, 10))
            for turn in range(120)
        ],
        None: [(0, "user", "no id")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    formatted_df = format_conversations(
        create_turns_df(spark, rows), codec, part_chars=500
    )
    assert formatted_df.filter("conv_id = 4").count() > 10

    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        target_text = "".join(text for _, role, text in turns if role == "assistant")
        transcript_hash, target_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, target_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_hash, len(target_text), target_hash)
        )
    assert_rows_equal(
        digest_conversations(formatted_df, codec).drop("formatted_chars", "n_tokens"),
        expected,
    )


def test_handles_empty_input(spark, codec):
    assert digest_conversations(
        format_conversations(create_turns_df(spark, []), codec), codec
    ).isEmpty()
