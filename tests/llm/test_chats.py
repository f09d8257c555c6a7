"""Tests for chat formatting and reply trees. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan, collect_row_counts
from tests.llm.corpus import (
    collect_by_id,
    read_sample_rows,
    table,
    add_conflicting_columns,
)
from tollbook.llm.chats import format_reply_trees, extract_loss_texts, parse_turns
from tollbook.llm.queries import read_table, compute_transcript_digests
from tollbook.llm.reply_trees import (
    select_best_paths,
    turns_to_reply_trees,
    attach_path_texts,
)

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, score double, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted_chats(formatted_df):
    text = F.col("text")
    columns = {
        "turns": parse_turns(text),
        "loss": extract_loss_texts(text, F.col("loss_spans")),
    }
    return collect_by_id(formatted_df.withColumns(columns), "conv_id")


def test_best_paths_match_brute_force_traversal(spark, as_if_large):
    rng, rows, expected = random.Random(1), [], set()
    for conv_id, (size, max_parent_gap) in enumerate(
        [(1, 1), (9, 1), (60, 3), (40, 40), (300, 300)]
    ):
        parents = {
            n: rng.randrange(max(0, n - max_parent_gap), n) if n else None
            for n in range(size)
        }
        scores = {n: float(rng.randint(0, 2)) for n in parents}
        rows += [(conv_id, n, parents[n], scores[n], "user", "") for n in parents]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        means = [sum(scores[n] for n in path) / len(path) for path in paths]
        ranked = sorted(
            zip(means, paths), key=lambda pair: (-pair[0], -len(pair[1]), pair[1][-1])
        )
        for branch, (mean, path) in enumerate(ranked[:3], start=1):
            expected |= {
                (conv_id, branch, mean, n, position)
                for position, n in enumerate(path, start=1)
            }
    assert collect_row_counts(
        select_best_paths(table(spark, rows, MESSAGES_SCHEMA), 3)
    ) == dict.fromkeys(expected, 1)


@pytest.mark.parametrize("small_tree_rows", [0, 10, 1_000])
def test_attach_path_texts_matches_inner_join(spark, as_if_large, small_tree_rows):
    rows = [
        (1, n, 0 if n else None, float(n), "user", f"reply {n}") for n in range(200)
    ]
    rows += [(2, 0, None, 0.0, "user", "twice")] * 2 + [(2, 1, 0, 0.0, "assistant", "")]
    messages = table(spark, rows, MESSAGES_SCHEMA)
    paths = select_best_paths(messages, 3)
    actual = attach_path_texts(messages, paths, small_tree_rows)
    expected = collect_row_counts(
        paths.join(messages, ["conv_id", "message_id"]).select(*actual.columns)
    )
    assert sum(expected.values()) == 9
    assert collect_row_counts(actual) == expected


def test_template_and_loss_mask(spark):
    rows = [
        (1, 1, None, None, "user", "Hi 😀"),
        (1, 2, 1, 0.2, "assistant", "Go away"),
        (1, 3, 1, 0.9, "assistant", "a < b </turn>"),
    ]
    (chat,) = format_reply_trees(
        add_conflicting_columns(table(spark, rows, MESSAGES_SCHEMA), "turn", "branch")
    ).collect()
    assert (
        chat.text
        == "<turn>user<says>Hi 😀</turn>\n<turn>assistant<says>a < b <\\/turn></turn>\n"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "a < b <\\/turn>"
    ]


def test_format_and_parse_round_trip_arbitrary_text(spark):
    rng = random.Random(2)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "says>",
        "<turn>",
        "</turn>\n",
        "<says>",
        "\n",
        "$1",
        "é",
        "",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in range(4)]
        for _ in range(500)
    ]
    rows = [
        (n, position, *turn)
        for n, chat in enumerate(chats)
        for position, turn in enumerate(chat)
    ]
    actual = parse_formatted_chats(
        format_reply_trees(turns_to_reply_trees(table(spark, rows, TURNS_SCHEMA)))
    )
    for conv_id, chat in enumerate(chats):
        assert list(map(tuple, actual[conv_id].turns)) == chat
        assert actual[conv_id].loss == [
            text for role, text in chat if role == "assistant"
        ]


def test_transcript_edge_cases(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 9, "assistant", None),
        (1, 2, None, ""),
        (1, -4, "user", long_text),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "b"),
        (None, 0, "user", "lost"),
    ]
    rows += [(3, 3 * turn, "assistant", str(turn)) for turn in range(70)]
    actual = parse_formatted_chats(
        format_reply_trees(
            turns_to_reply_trees(
                add_conflicting_columns(table(spark, rows, TURNS_SCHEMA), "score")
            )
        )
    )
    assert {
        conv_id: [turn.text for turn in row.turns] for conv_id, row in actual.items()
    } == {
        1: [long_text, "", "", "last"],
        2: ["a", "b", "b"],
        3: list(map(str, range(70))),
    }
    assert (actual[1].loss, actual[2].loss) == ([""], [])


def test_extracts_all_loss_spans_from_very_long_conversation(spark):
    rng = random.Random(3)
    text = "".join(rng.choices("aé😀\n\u2028", k=4_096_000))
    offsets = [0, 0, 256, 512, *sorted(rng.choices(range(512, len(text)), k=50_000))]
    offsets += [len(text), len(text)]
    spans = [{"start": start, "end": end} for start, end in zip(offsets, offsets[1:])]
    schema = "text string, spans array<struct<start: long, end: long>>"
    chat = spark.createDataFrame([(text, spans)], schema)
    (actual,) = chat.select(extract_loss_texts(F.col("text"), F.col("spans"))).first()
    assert actual == [text[span["start"] : span["end"]] for span in spans]


def test_drops_replies_unreachable_from_root(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 99, 5: 6, 6: 5, 7: 6, 8: 8, None: 1}
    rows = [
        (1, n, parent, float(n or 0), "user", str(n)) for n, parent in parents.items()
    ]
    actual = parse_formatted_chats(
        format_reply_trees(table(spark, rows, MESSAGES_SCHEMA), branches=9)
    )
    assert [turn.text for turn in actual[1].turns] == ["1", "2", "3"]


def test_empty_table(spark):
    assert compute_transcript_digests(table(spark, [], TURNS_SCHEMA)).count() == 0


def test_transcript_digests_match_python_reference(spark, samples):
    chats = defaultdict(list)
    for row in sorted(
        read_sample_rows(samples, "conversations"), key=lambda row: row["turn"]
    ):
        chats[row["conv_id"]].append(row)
    digests = compute_transcript_digests(
        read_table(spark, str(samples), "conversations")
    )
    assert "Python" not in get_physical_plan(digests)
    actual = collect_by_id(digests, "conv_id")
    assert actual.keys() == chats.keys()
    for conv_id, turns in chats.items():
        transcript = "".join(f"{turn['role']}\n{turn['text']}\n" for turn in turns)
        loss_text = "".join(
            turn["text"] for turn in turns if turn["role"] == "assistant"
        )
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        assert actual[conv_id][1:5] == (
            len(turns),
            hashes[0],
            len(loss_text),
            hashes[1],
        )
