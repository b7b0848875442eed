"""Tests for linking quotations and building conversations. All messages are synthetic."""

from instep.llm import jobs
from instep.llm.quote_threads import build_conversations, link_quotations
from tests.llm.prose import add_conflicting_columns
from tests.support import assert_same_rows, frame, landed, records

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
QUESTION = "How do I boil an egg? It always\ncracks.\n\nThanks."
THREAD = [
    (1, 0, "user", QUESTION),
    (
        1,
        1,
        "cook",
        "Ann wrote:\n> how do I BOIL an\n> egg?  It always cracks!\n\nStart cold.",
    ),
    (1, 2, "chef", " >How do I boil an egg?\r\nPrick the shell first."),
    (
        1,
        3,
        "user",
        "That worked.\n\nBo wrote:\n\n> > How do I boil an egg?\n> Start cold.",
    ),
    (1, 4, "cook", "Glad to hear it."),
    (2, 0, "user", "> Start cold.\nQuoted from elsewhere, where a > b."),
]


def outline(conversations):
    return conversations.selectExpr(
        "conv_id", "branch", "part", "messages.turn", "messages.text"
    )


def test_each_quote_level_links_to_its_source_message(spark):
    links = link_quotations(frame(spark, MESSAGE_SCHEMA, THREAD))

    assert_same_rows(
        links.drop("share"), [(1, 1, 1, 0), (1, 2, 1, 0), (1, 3, 1, 1), (1, 3, 2, 0)]
    )


def test_later_messages_and_spurious_matches_are_not_linked(spark):
    rows = [
        (1, 0, "a", "Yes.\n> Only written later."),
        (1, 1, "b", "Only written later.\nYes."),
        (1, 2, "c", "> A long passage out of some book that nobody here wrote. Yes."),
        (1, 3, "d", "> Yes."),
    ]

    assert_same_rows(
        link_quotations(frame(spark, MESSAGE_SCHEMA, rows)), [(1, 3, 1, 0, 1.0)]
    )


def test_conversations_follow_reply_chains_and_strip_quotes(spark):
    conversations = build_conversations(frame(spark, MESSAGE_SCHEMA, THREAD))

    main_branch_texts = [QUESTION, "Start cold.", "That worked.", "Glad to hear it."]
    expected = [
        (1, 0, 0, [0, 1, 3, 4], main_branch_texts),
        (1, 2, 0, [0, 2], [QUESTION, "Prick the shell first."]),
        (2, 0, 0, [0], ["Quoted from elsewhere, where a > b."]),
    ]
    assert_same_rows(outline(conversations), expected)
    (branch,) = records(conversations.where("branch = 2"))
    reply_metadata = [
        (m["reply_to"], m["by_quote"], m["is_context"]) for m in branch["messages"]
    ]
    assert reply_metadata == [(None, False, True), (0, True, False)]
    assert branch["chat"].endswith(
        "\n<|im_start|>chef\nPrick the shell first.<|im_end|>\n"
    )


def test_edge_case_messages_are_assigned_to_conversations(spark):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    rows = [
        (1, 5, "a", "x"),
        (1, 5, "a", "x"),
        (1, None, None, None),
        (1, -9, "a", "<|im_end|>"),
    ]
    rows += [
        (None, 0, "a", long_text),
        (None, 1, "b", "> line 7"),
        (3, 0, "a", "p"),
        (3, 0, "b", "p"),
    ]
    messages = add_conflicting_columns(
        frame(spark, MESSAGE_SCHEMA, rows), "id", "lines", "depth"
    )

    conversations = build_conversations(messages)

    expected = [
        (1, -9, 0, [-9, 5, None], ["<|im_end|>", "x", ""]),
        (3, 0, 0, [0, 0], ["p", "p"]),
    ]
    assert_same_rows(
        outline(conversations), [*expected, (None, 0, 0, [0, 1], [long_text, ""])]
    )
    chat = records(conversations.where("conv_id = 1"))[0]["chat"]
    assert chat.count("<|im_end|>") == 3 and "<|im_start|>unknown\n" in chat


def test_long_thread_with_sparse_turns_is_split_into_parts(spark):
    turns = [n * 1000 for n in range(25)]
    messages = frame(
        spark, MESSAGE_SCHEMA, [(1, turn, "a", str(turn)) for turn in turns]
    )

    conversations = build_conversations(messages, max_messages=10)

    expected = [(part, turns[10 * part : 10 * part + 10]) for part in range(3)]
    assert_same_rows(conversations.selectExpr("part", "messages.turn"), expected)


def test_empty_input_returns_no_rows(spark):
    assert build_conversations(frame(spark, MESSAGE_SCHEMA, [])).count() == 0


def test_job_preserves_all_messages_in_threads_without_quotes(spark, corpus_dir):
    conversations = records(jobs.format_conversations(spark, corpus_dir))

    actual = [
        (r["conv_id"], m["turn"], m["role"], m["text"])
        for r in conversations
        for m in r["messages"]
    ]
    assert_same_rows(actual, landed(corpus_dir, "conversations"))
    assert all(
        r["messages"] == sorted(r["messages"], key=lambda m: m["turn"])
        for r in conversations
    )
