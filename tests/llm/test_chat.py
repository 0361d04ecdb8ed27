import hashlib
import random
from itertools import groupby

import pytest

from tests.llm.corpus import generate_text, stored, with_conflicting_columns
from tests.support import make_df
from tickerloom.llm.chat import START_STATE, ChatTemplate, format_chats, assemble_chats
from tickerloom.llm.reports import chat_round_trip
from tickerloom.llm.tables import SCHEMAS, read_corpus_table

# All chat turns in this file are synthetic test data.
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def turns(spark, rows):
    return make_df(spark, list(rows), SCHEMAS["conversations"]).repartition(3)


def collect_by_conversation(df):
    return {row["conv_id"]: row for row in df.toArrow().to_pylist()}


def assert_round_trip(result, rows):
    actual = collect_by_conversation(result)
    for conv_id, group in groupby(sorted(rows), key=lambda row: row[0]):
        messages = [(role, text) for _, _, role, text in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        assert tuple(actual.pop(conv_id).values())[1:5] == (
            len(messages),
            digests[0],
            len(assistant_text),
            digests[1],
        )
    assert not actual


def test_segments_and_loss_mask(spark):
    chat = assemble_chats(
        format_chats(
            turns(spark, [(1, 5, "assistant", "yes<|im_end|>"), (1, 2, "user", "hi")])
        )
    ).first()
    assert [(segment.text, segment.loss) for segment in chat.segments] == [
        ("<|im_start|>user\n", False),
        ("hi", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        ("yes␛2;", True),
        ("<|im_end|>\n", False),
    ]
    assert chat.formatted == "".join(segment.text for segment in chat.segments)


@pytest.mark.parametrize("piece_turns", [1, 2, 256])
def test_role_order_validation_is_independent_of_chunk_size(spark, piece_turns):
    expected = {
        "suaua": ([], True),
        "uatta": ([], True),
        "uau": ([], False),
        "aua": ([0], False),
        "uuasua": ([1, 3], False),
        "uxa": ([1, 2], False),
    }
    rows = [
        (n, turn, ROLES[letter], "text")
        for n, order in enumerate(expected)
        for turn, letter in enumerate(order)
    ]
    chats = collect_by_conversation(
        assemble_chats(format_chats(turns(spark, rows), piece_turns=piece_turns))
    )
    assert [
        (chats[n]["misplaced_turns"], chats[n]["valid"]) for n in range(len(expected))
    ] == list(expected.values())


def test_custom_template(spark):
    template = ChatTemplate(
        opening="[",
        separator="] ",
        closing="</s>",
        control_strings=("</s>",),
        escape="\\",
        transitions=((START_STATE, "bot"),),
        final_roles=("bot",),
        loss=(("bot", "text"), ("bot", "footer")),
    )
    chat = assemble_chats(
        format_chats(turns(spark, [(1, 0, "bot", "a</s>\\")]), template)
    ).first()
    assert (chat.formatted, chat.valid) == ("[bot] a\\1;\\0;</s>", True)
    assert [segment.loss for segment in chat.segments] == [False, True, True]
    with pytest.raises(ValueError):
        ChatTemplate(closing="\n\n")


def test_adversarial_texts_and_roles_round_trip(spark, many_tasks):
    rng = random.Random(1)
    parts = [
        "<|im_start|>",
        "<|im_end|>",
        "<|im_",
        "end|>",
        "\n",
        "␛",
        "␛1;",
        "0;",
        "assistant",
        "𝄞",
        " ",
        "",
    ]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", *parts]),
            "".join(rng.choices(parts, k=turn % 7)),
        )
        for conv_id in range(40)
        for turn in range(-3, 12)
    ]
    assert_round_trip(chat_round_trip(turns(spark, rows)), rows)


def test_long_conversation_is_rendered_in_bounded_chunks(spark):
    rows = [
        (1, turn, ROLES["ua"[turn % 2]], generate_text(turn, 3 if turn else 100_000))
        for turn in range(5000)
    ]
    assert (
        max(
            row.n_turns
            for row in format_chats(turns(spark, rows)).select("n_turns").collect()
        )
        == 256
    )
    assert_round_trip(chat_round_trip(turns(spark, rows)), rows)


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(None, 0, None, None)]
    chats = collect_by_conversation(
        assemble_chats(format_chats(with_conflicting_columns(turns(spark, rows))))
    )
    assert [
        segment["text"] for segment in chats[1]["segments"] if segment["kind"] == "text"
    ] == ["a", "a", "b", "z"]
    assert chats[1]["misplaced_turns"] == [0, 0, None]
    assert (chats[None]["formatted"], chats[None]["valid"]) == (
        "<|im_start|>\n<|im_end|>\n",
        False,
    )


def test_empty_input(spark):
    assert chat_round_trip(turns(spark, [])).count() == 0


def test_stored_conversations_round_trip(spark, small_dir):
    rows = [tuple(row.values()) for row in stored(small_dir, "conversations")]
    assert_round_trip(
        chat_round_trip(read_corpus_table(spark, small_dir, "conversations")), rows
    )
