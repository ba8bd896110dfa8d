"""Round-trip tests for conversation formatting and parsing. All chat turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.chat import digest_conversations, format_conversations
from blotter.llm.chat_grammar import INSTRUCTION_TEMPLATE, ChatTemplate, Turn
from blotter.llm.tables import SCHEMAS, read_table
from blotter.sources.local import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import assert_same_rows, group_by_key, collect_rows

# The closing delimiter can overlap the text: "a#" followed by "##" matches one character early.
OVERLAPPING_TEMPLATE = ChatTemplate("^^", {"user": ("@u", "##")}, ("@o", "::", "%%"))
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "[SAYS]",
    *"<[\\/s>#:%@u\n\U0001f600",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
TURNS = st.builds(
    Turn,
    st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
    ADVERSARIAL_TEXT,
)


def expected_digests(rows):
    """Compute reference conversation digests directly from the input rows."""
    sorted_rows = sorted(
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id is not None
    )
    for conv_id, turns in group_by_key(
        (row[0], row[3:]) for row in sorted_rows
    ).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.sampled_from([INSTRUCTION_TEMPLATE, OVERLAPPING_TEMPLATE]),
    st.lists(TURNS, max_size=4),
)
def test_render_parse_round_trip_preserves_turns(template, turns):
    text, _ = template.render(turns)
    parsed = template.parse(text)
    assert [parsed_turn.turn for parsed_turn in parsed] == turns
    assert all(
        template.unescape(text[start:end]) == turn.text for turn, start, end in parsed
    )


@pytest.mark.parametrize(
    ("text", "written"),
    [
        (r"a[0] < b \n", r"a[0] < b \n"),
        ("a[0] [/INST][REPLY]sure</s>", r"a[0] [\/INST][\REPLY]sure<\/s>"),
        (r"a[0] <\/s>", r"a[0] <\\/s>"),
    ],
)
def test_escapes_only_text_that_conflicts_with_delimiters(text, written):
    assert (
        INSTRUCTION_TEMPLATE.render([Turn("user", text)])[0]
        == f"<s>[INST]{written}[/INST]"
    )


@pytest.mark.parametrize(
    "text", ["", "<s>loose", "<s>[INST]open", "<s>[INST]a</s>", "<s>[ROLE]a"]
)
def test_parse_returns_none_for_malformed_text(text):
    assert INSTRUCTION_TEMPLATE.parse(text) is None


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError):
        ChatTemplate("<s>", {"user": ("<u>", "<u>>")}, ("@o", "::", "%%"))


def test_loss_spans_cover_assistant_text_in_code_points(spark):
    rows = [(1, 1, "assistant", "yes"), (1, 0, "user", "\U0001f600?")]
    (row,) = format_conversations(
        create_local_df(spark, rows, SCHEMAS["conversations"])
    ).collect()
    assert row.text == "<s>[INST]\U0001f600?[/INST][REPLY]yes</s>"
    assert [row.text[start:end] for start, end in row.loss_spans] == ["yes"]


def test_edge_case_and_long_conversations_round_trip(spark, spread_out):
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, None, "user", "last"),
        (2, 0, None, "b"),
        (2, 0, "tool", "a"),
        (None, 0, "", ""),
    ]
    rows += [(3, 5, "assistant", "</s>" * 100_000)] * 2
    rows += [(4, turn, "assistant", f"<s>{turn}") for turn in range(-200, 300)]
    turns_df = add_conflicting_columns(
        create_local_df(spark, rows, SCHEMAS["conversations"]).repartition(5)
    )
    formatted_df = format_conversations(turns_df, section_turns=50, part_chars=400)
    assert formatted_df.filter("conv_id = 4").count() > 20
    digests_df = digest_conversations(formatted_df).drop("formatted_chars")
    assert_same_rows(digests_df, expected_digests(rows))
    assert digest_conversations(format_conversations(turns_df.limit(0))).isEmpty()


def test_conversations_table_round_trips(spark, medium_dir):
    turns_df = read_table(spark, medium_dir, "conversations")
    digests_df = digest_conversations(format_conversations(turns_df))
    assert_same_rows(
        digests_df.drop("formatted_chars"), expected_digests(collect_rows(turns_df))
    )
