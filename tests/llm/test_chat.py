"""Test that chat formatting round-trips arbitrary text. All conversations are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from fleetwake.llm.chat import format_conversations, extract_loss_text, parse_turns
from fleetwake.llm.queries import chat_digests
from tests.comparing import get_physical_plan, records
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    *"<s> </s> [INST] [/INST] [REPLY] [TEXT] [/ROLE] <|image:1|> s> INST]".split(),
    *"<[\\/$é\n",
]


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(3)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(9)))
        for _ in range(1500)
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", "[TEXT]</s>", "", None]
    rows = [
        (i % 100, i // 100, rng.choice(roles), text) for i, text in enumerate(texts)
    ]
    turns = spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA).selectExpr(
        "*", "1 AS parts", "2 AS place"
    )
    formatted = format_conversations(turns)
    parsed_by_id = index_by_id(
        formatted.select(
            "conv_id",
            parse_turns(F.col("formatted")).alias("turns"),
            extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        ),
        "conv_id",
    )
    for conv_id in range(100):
        expected_turns = [
            {"role": role or "", "text": text or ""}
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert parsed_by_id[conv_id].turns == expected_turns
        assert parsed_by_id[conv_id].loss == "".join(
            turn["text"] for turn in expected_turns if turn["role"] == "assistant"
        )
    plan = get_physical_plan(formatted)
    assert plan.count(") Exchange") == 1 and "EvalPython" not in plan


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "Compare"},
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"text": "<|x"},
        {"type": "video"},
        {"type": "image"},
    ]
    fields = "type string, text string, uri string, width int, height int, seconds double, pages int"
    rows = [
        (1, 0, "user", None, question),
        (1, 1, "assistant", None, answer),
        (1, 2, "user", "Thanks", None),
    ]
    (row,) = records(
        format_conversations(
            spark.createDataFrame(
                rows, f"{TURNS_SCHEMA}, parts array<struct<{fields}>>"
            )
        )
    )
    assert row.formatted == (
        "<s>[INST]Compare\n<|image:1|>\n<|audio:2|>[/INST]"
        "[REPLY]<|document:3|>\n<\\|x\n<|file:4|>\n<|image:5|></s>[INST]Thanks[/INST]"
    )
    attachments = [
        (row.formatted[part["start"] : part["end"]], part["uri"], part["tokens"])
        for part in row.attachments
    ]
    assert attachments == [
        ("<|image:1|>", "a.png", 64 + 4 * 256),
        ("<|audio:2|>", "b.wav", 38),
        ("<|document:3|>", "c.pdf", 1536),
        ("<|file:4|>", None, 1),
        ("<|image:5|>", None, 64 + 256),
    ]
    assert row.attachment_tokens == sum(tokens for *_, tokens in attachments)
    assert [row.formatted[span["start"] : span["end"]] for span in row.loss_spans] == [
        "<\\|x"
    ]


def test_turn_order_is_deterministic_for_ties_duplicates_and_long_conversations(spark):
    rows = [
        (None, 0, "assistant", "a"),
        (None, 0, "user", "a"),
        (None, 0, "user", "b"),
        (None, 0, "user", "b"),
    ]
    rows += [(None, turn, "user", str(turn)) for turn in range(1, 3000)] + [
        (None, None, "user", "last")
    ]
    turns = spark.createDataFrame(rows[::-1], TURNS_SCHEMA)
    assert sorted(row.n_turns for row in records(format_conversations(turns))) == [
        1,
        952,
        1024,
        1027,
    ]
    (digest,) = records(chat_digests(turns))
    expected = hashlib.sha256(
        "".join(f"{role}\n{text}\n" for *_, role, text in rows).encode()
    ).hexdigest()
    assert (digest.n_turns, digest.turns_sha256, digest.loss_chars) == (
        len(rows),
        expected,
        1,
    )


def test_digests_partition_by_segment_and_return_one_row_per_conversation(spark):
    turns_by_conv_id = {
        None: [0, 1],
        1: [0, 1024, 5000],
        2: [7, None],
        3: [None],
        4: [2000, 2001],
    }
    rows = [
        (conv_id, turn, "assistant", f"{turn};")
        for conv_id, turns in turns_by_conv_id.items()
        for turn in turns
    ]
    digests = chat_digests(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA).selectExpr("*", "1 AS id")
    )
    assert re.search(
        r"hashpartitioning\(conv_id#\d+L, segment#", get_physical_plan(digests)
    )
    digest_rows = records(digests)
    assert len(digest_rows) == len(turns_by_conv_id)
    assert {row.conv_id: row.loss_sha256 for row in digest_rows} == {
        conv_id: hashlib.sha256(
            "".join(f"{turn};" for turn in turns).encode()
        ).hexdigest()
        for conv_id, turns in turns_by_conv_id.items()
    }
