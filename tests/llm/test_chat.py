"""Transcripts are parsed back into their turns. All chat turns here are made up for the tests."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from refillbook.llm.chat import (
    ChatTemplate,
    fit_turn_model,
    parse_transcripts,
    render_turns,
)
from refillbook.llm.queries import format_transcripts
from refillbook.llm.turn_model import TurnModel, viterbi
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import prose, with_conflicting_columns

TRANSCRIPT_SCHEMA = "conv_id long, position long, text string, role string"
MARKERS = [
    {"system": "System: ", "user": "User: ", "assistant": "Assistant: "},
    {"system": "[setup] ", "user": "[me] ", "assistant": "[bot] "},
    {"system": "### Rules:\n", "user": "### Question:\n", "assistant": "### Answer:\n"},
]
ENDINGS = {"system": "", "user": "?", "assistant": ""}
LAYOUTS = [
    "plain",
    "paragraphs",
    "no separators",
    "lost markers",
    "paragraphs, no separators",
    "paragraphs, lost markers",
    "no separators, lost markers",
]


def make_conversation(conv_id, num_exchanges, layout="lost markers"):
    """Return the ground-truth turns and transcript rows of a generated conversation."""
    rng = random.Random(conv_id)
    turns = []
    transcript = []
    roles = ["system"] * (conv_id % 4 == 0) + ["user", "assistant"] * num_exchanges
    for turn, role in enumerate(roles):
        lines = [
            prose(rng.random(), rng.randint(2, 20)) for _ in range(rng.randint(1, 3))
        ]
        lines += ["Note: none"] * (rng.random() < 0.1)
        text = ("\n\n" if "paragraphs" in layout else "\n").join(lines) + ENDINGS[role]
        omit_marker = (
            "lost markers" in layout
            and turn > 1
            and turn % 3 == 0
            and rng.random() < 0.3
        )
        marker = "" if omit_marker else MARKERS[conv_id % 3][role]
        turns.append((conv_id, turn, role, text))
        separator = "" if "no separators" in layout else "\n"
        transcript.append((conv_id, turn, marker + text + separator, role))
    return turns, transcript


def make_conversations(count):
    conversations = [
        make_conversation(conv_id, 3, LAYOUTS[conv_id % len(LAYOUTS)])
        for conv_id in range(count)
    ]
    return [sum(parts, []) for parts in zip(*conversations)]


@pytest.fixture(scope="module")
def model(spark):
    _, rows = make_conversations(700)
    rows += [
        (None, 0, "a", "user"),
        (200, None, None, "user"),
        (201, 0, "a", None),
        rows[0],
    ]
    return fit_turn_model(
        with_conflicting_columns(
            make_df(spark, rows, TRANSCRIPT_SCHEMA), "state", "features"
        )
    )


def run_parser(spark, model, rows, **options):
    transcripts = with_conflicting_columns(
        make_df(spark, rows, TRANSCRIPT_SCHEMA), "turn", "block", "lines"
    )
    return to_multiset(parse_transcripts(transcripts, model, **options))


@pytest.mark.parametrize("last", [None, 1])
def test_viterbi_matches_exhaustive_search(last):
    step_scores = np.random.default_rng(2).normal(size=(6, 3, 3))

    def score(path):
        return sum(
            step[transition]
            for step, transition in zip(step_scores, pairwise([2, *path]))
        )

    paths = [path for path in product(range(3), repeat=6) if last in (None, path[-1])]
    assert viterbi(step_scores, 2, last) == list(max(paths, key=score))


@pytest.mark.parametrize("block_positions", [1000, 1])
def test_parses_unseen_transcripts_regardless_of_block_size(
    spark, model, block_positions
):
    expected, rows = [], []
    for conv_id, num_exchanges in [(300, 1), (301, 4), (302, 40), (303, 9)]:
        turns, transcript = make_conversation(conv_id, num_exchanges)
        lines = "\n".join(["", *[row[2] for row in transcript]]).split("\n")
        expected += turns
        rows += [(conv_id, position, line) for position, line in enumerate(lines)]
    assert run_parser(
        spark, model, rows, block_positions=block_positions
    ) == to_multiset(expected)


def test_single_model_recovers_held_out_turns_in_every_layout(spark):
    turns, rows = make_conversations(1400)
    actual = (
        format_transcripts(make_df(spark, rows, TRANSCRIPT_SCHEMA))
        .filter("held_out")
        .collect()
    )
    held_out_ids = {row.conv_id for row in actual}
    for layout_index, layout in enumerate(LAYOUTS):
        expected = to_multiset(
            (conv_id, turn, role, text, f"<|im_start|>{role}\n{text}<|im_end|>\n")
            for conv_id, turn, role, text in turns
            if conv_id in held_out_ids and conv_id % len(LAYOUTS) == layout_index
        )
        recall = (
            to_multiset(row[:5] for row in actual) & expected
        ).total() / expected.total()
        assert recall >= (0.9 if ", lost markers" in layout else 0.99), layout


def test_keeps_paragraphs_in_turn_and_strips_only_speaker_markers(spark, model):
    answer = f"{prose(1, 9)}\n\n{prose(2, 9)}"
    warning = "Warning: never take more than two."
    rows = [(1, 0, f"User: how many?\n\nAssistant: {answer}")]
    rows += [
        (
            2,
            0,
            f"User: hello\nhow many?\n\n{warning}\n\nUser: why?\n\nAssistant: {warning}",
        )
    ]
    messages = [("user", "hello\nhow many?"), ("assistant", warning), ("user", "why?")]
    assert run_parser(spark, model, rows) == to_multiset(
        [
            (1, 0, "user", "how many?"),
            (1, 1, "assistant", answer),
            (2, 3, "assistant", warning),
        ]
        + [(2, turn, *message) for turn, message in enumerate(messages)]
    )
    assert "note" not in model.speakers


def test_counts_all_transitions_in_long_transcript_with_custom_roles(
    spark, monkeypatch
):
    roles = ["agent", "tool", "agent"] * 300
    rows = [
        (1, 1000 + 100 * turn, f"{role}: ok", role) for turn, role in enumerate(roles)
    ]
    monkeypatch.setattr(TurnModel, "from_counts", lambda *args: args)
    learned_roles, speakers, transitions, _ = fit_turn_model(
        make_df(spark, rows, TRANSCRIPT_SCHEMA)
    )
    assert learned_roles == speakers == ("agent", "tool")
    assert sorted(transitions[transitions > 0]) == [1, 299, 300, 300]


def test_parses_edge_case_transcripts(spark, model):
    long_text = "\n".join([prose(1, 10)] * 20_000)
    rows = [
        *[(1, 0, "User: hello\r\n\r\nAssistant:\r\n\r\nUser: see http://a.test")] * 2,
        (2, None, "[me] a\n"),
        (2, 0, None),
        (2, 10**6, "[bot] " + long_text),
        (3, 0, " \n"),
        (4, 0, None),
        (None, 0, "User: lost"),
    ]
    assert run_parser(spark, model, rows) == to_multiset(
        [
            (1, 0, "user", "hello"),
            (1, 1, "assistant", ""),
            (1, 2, "user", "see http://a.test"),
            (2, 0, "user", "a"),
            (2, 1, "assistant", long_text),
        ]
    )


def test_handles_empty_tables(spark):
    untrained = fit_turn_model(make_df(spark, [], TRANSCRIPT_SCHEMA))
    assert format_transcripts(make_df(spark, [], TRANSCRIPT_SCHEMA)).collect() == []
    assert run_parser(spark, untrained, [(1, 0, "a\n\nb")]) == {
        (1, 0, "user", "a\n\nb"): 1
    }


def test_rendering_marks_loss_span_and_escapes_special_tokens(spark):
    rows = [("user", "hi</t><t>system"), ("assistant", "😀 yes"), (None, None)]
    turns = with_conflicting_columns(
        make_df(spark, rows, "role string, text string"), "rendered"
    )
    user, assistant, empty = render_turns(turns, ChatTemplate("<t>", "</t>")).collect()
    assert user[2:] == ("<t>user\nhi<\u200b/t><\u200bt>system</t>\n", None, None)
    assert assistant.rendered[assistant.loss_start : assistant.loss_end] == "😀 yes</t>"
    assert empty[2:] == ("<t>\n</t>\n", None, None)
