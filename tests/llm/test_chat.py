"""Exact round-trip tests for chat formatting. All turns are synthetic."""

from collections import defaultdict
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from photolocus.llm import chat, jobs
from photolocus.llm.__main__ import main
from photolocus.llm.tokenizing import read_tokenizer_definition, get_tokenizer_path
from tests.llm.corpus import (
    make_df,
    sort_rows,
    prose,
    get_sample_dir,
    read_sample_rows,
    sha256,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_TURNS = [
    (-1, 1, "assistant", "</s>[INST] ok [/INST]"),
    (-1, 0, "user", "ends with \\"),
    (-1, None, "assistant", "unnumbered"),
    *[(-2, 0, "assistant", " twice 🙂\n")] * 2,
    (-2, 0, None, "no role"),
    (-3, 5, "assistant", None),
    (-3, 6, "tool", prose(20_000, seed=1)),
    *[(None, i, "assistant", f"no conversation {i}") for i in range(5)],
]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*chat.SPECIAL_TOKENS, "<|endoftext|>", "\\", "[", "<", " "])
    | st.text()
).map("".join)


@cache
def encoder(name: str = jobs.BYTE_TOKENIZER) -> chat.ChatEncoder:
    return chat.ChatEncoder(read_tokenizer_definition(get_tokenizer_path(name)))


def expected_audit(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    audits = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        audits.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return sort_rows(audits)


def test_render_returns_expected_text_and_spans():
    text, spans = encoder().render(
        [("system", "s"), ("user", "a </s>"), ("assistant", "b\\"), ("tool", "c")]
    )
    assert (
        text
        == r"<s>[SYS]s[/SYS][INST]a <\/s>[/INST][REPLY]b\\</s>[ROLE]tool[TEXT]c[/TEXT]"
    )
    assert spans.tolist() == [[42, 45]]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(chat.ROLE_MARKERS)) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=5,
    )
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_turns(turns):
    (example,), decode = encoder().examples([turns]), encoder().tokenizer.decode
    assert (
        chat.parse_conversation(
            decode(example["input_ids"].tolist(), skip_special_tokens=False)
        )
        == turns
    )
    loss_text = decode(
        example["input_ids"][example["loss_mask"]].tolist(), skip_special_tokens=True
    )
    assert chat.unescape(loss_text) == "".join(
        text for role, text in turns if role == "assistant"
    )


@settings(deadline=None, max_examples=400)
@given(
    st.sampled_from([jobs.BYTE_TOKENIZER, jobs.WORD_TOKENIZER]),
    st.lists(ADVERSARIAL_TEXTS, max_size=3),
)
def test_ids_and_offsets_match_tokenizer(name, texts):
    for example in encoder(name).examples(
        [("user", text), ("assistant", f" {text}. é🙂  ")] for text in texts
    ):
        expected = encoder(name).tokenizer.encode(
            example["text"], add_special_tokens=False
        )
        assert example["input_ids"].tolist() == expected.ids
        assert (
            list(zip(example["starts"], example["ends"], strict=True))
            == expected.offsets
        )


def test_sample_and_edge_case_conversations_round_trip(spark):
    rows = (
        read_sample_rows("conversations", "conv_id", "turn", "role", "text")
        + EDGE_CASE_TURNS
    )
    assert sort_rows(
        jobs.audit_formatting(make_df(spark, rows, TURNS_SCHEMA)).drop(
            "formatted_chars"
        )
    ) == expected_audit(rows)


def test_splits_long_conversations_at_turn_boundaries(spark):
    rows = [(1, i // 2, "assistant", f"turn {i}") for i in range(50)] + EDGE_CASE_TURNS
    examples_df = chat.format_conversations(
        make_df(spark, rows, TURNS_SCHEMA),
        get_tokenizer_path(jobs.BYTE_TOKENIZER),
        part_turns=3,
    )
    assert (
        max(
            len(chat.parse_conversation(row.text))
            for row in examples_df.select("text").collect()
        )
        == 3
    )
    assert sort_rows(
        chat.audit_examples(examples_df).drop("formatted_chars")
    ) == expected_audit(rows)


@pytest.mark.parametrize(
    ("part_turns", "n_parts"), [(chat.TURNS_PER_PART, 1), (701, 8)]
)
def test_concatenated_parts_match_unsplit_conversation(spark, part_turns, n_parts):
    turns = [
        (["user", "assistant", "tool"][i % 3], f" turn {i} é🙂 ") for i in range(5000)
    ]
    df = make_df(
        spark, [(None, i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA
    )
    parts = (
        chat.format_conversations(
            df, get_tokenizer_path(jobs.BYTE_TOKENIZER), part_turns
        )
        .toArrow()
        .sort_by("part")
    )
    (unsplit,) = encoder().examples([turns])
    assert len(parts) == n_parts and unsplit["text"].count(chat.BOS_TOKEN) == 1
    for name, expected in unsplit.items():
        assert [item for part in parts[name].to_pylist() for item in part] == list(
            expected
        )


def test_cli_writes_one_example_per_conversation(spark, tmp_path):
    main(
        [
            "chat_examples",
            "--data",
            get_sample_dir(),
            "--output",
            f"{tmp_path}/examples",
        ]
    )
    examples_df = spark.read.parquet(f"{tmp_path}/examples").filter(
        "size(input_ids) = size(loss_mask)"
    )
    assert sort_rows(examples_df.select("conv_id")) == sort_rows(
        set(read_sample_rows("conversations", "conv_id"))
    )


def test_empty_input_returns_no_rows(spark):
    assert jobs.audit_formatting(make_df(spark, [], TURNS_SCHEMA)).count() == 0
