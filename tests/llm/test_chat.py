"""Round-trip tests for conversation formatting. All chat turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from levyline.llm import chat, jobs
from levyline.llm.chat_template import MARKERS, OTHER_ROLE_MARKERS, ChatTemplate
from tests.compare import table, collect_sorted_tuples
from tests.llm.corpus import read_generated_table

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_MARKERS = [
    *OTHER_ROLE_MARKERS,
    *(marker for pair in MARKERS.values() for marker in pair),
]
MARKER_FRAGMENTS = [
    *CONTROL_MARKERS,
    *(marker[1:] for marker in CONTROL_MARKERS),
    *"<[\\/s>]\n𠀋",
]
adversarial_text = st.lists(st.sampled_from(MARKER_FRAGMENTS), max_size=8).map("".join)


def compute_expected_digests(turns):
    conversations = {}
    for conv_id, turn, role, text in turns:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        assistant_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        transcript_hash, assistant_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        yield conv_id, len(conv_turns), transcript_hash, len(
            assistant_text
        ), assistant_hash


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(list(MARKERS)) | adversarial_text, adversarial_text),
        max_size=4,
    )
)
def test_round_trip_preserves_turns_and_escapes_control_markers(turns):
    template = ChatTemplate()
    formatted = template.render(turns)
    parsed = list(template.parse(formatted))
    assert [(turn.role, turn.text) for turn in parsed] == turns
    assert not any(
        marker in formatted[turn.start : turn.end]
        for turn in parsed
        for marker in CONTROL_MARKERS
    )


def test_only_conflicting_content_is_escaped():
    turns = [("user", r"C:\new [x]"), ("assistant", r"</s> <\/s>"), ("tool", "")]
    assert (
        ChatTemplate().render(turns)
        == r"[INST]C:\new [x][/INST]<s><\/s> <\\/s></s>[ROLE]tool[TEXT][/ROLE]"
    )


@pytest.mark.parametrize("broken", ["hello", "[INST]open", "[INST]a</s>", "<s>a</s>b"])
def test_parse_rejects_malformed_text(broken):
    with pytest.raises(ValueError, match="character"):
        list(ChatTemplate().parse(broken))


def test_edge_case_and_generated_conversations_round_trip_with_max_turns(spark):
    turns = [
        *(
            (-1, turn, ["user", "assistant"][turn % 2], f"</s>{turn}")
            for turn in range(-20, 300)
        ),
        *[(-2, 0, "assistant", "again")] * 40,
        (-2, 0, "assistant", "a tie"),
        (-2, None, None, None),
        (None, 1, "assistant", "long 𠀋 " * 100_000),
        *(tuple(row.values()) for row in read_generated_table("conversations")),
    ]
    turns_df = table(spark, TURN_SCHEMA, turns).selectExpr(
        "*", "'own' AS stretch", "'own' AS piece"
    )
    formatted_df = chat.format_conversations(turns_df, max_turns=16)
    assert {
        row[:-1]
        for row in collect_sorted_tuples(
            chat.compute_conversation_digests(formatted_df)
        )
    } == set(compute_expected_digests(turns))
    assert set(
        collect_sorted_tuples(
            formatted_df.filter("NOT whole AND conv_id < 0"), "conv_id"
        )
    ) == {(-1,), (-2,)}
    assert (
        formatted_df.filter("whole").count()
        > 0.9 * turns_df.select("conv_id").distinct().count()
    )
    assert (
        max(
            len(list(ChatTemplate().parse(text)))
            for (text,) in collect_sorted_tuples(formatted_df, "text")
        )
        == 16
    )
    assert jobs.conversation_digests(turns_df.limit(0)).isEmpty()
    assert {
        row[:-1] for row in collect_sorted_tuples(jobs.conversation_digests(turns_df))
    } == set(compute_expected_digests(turns))
