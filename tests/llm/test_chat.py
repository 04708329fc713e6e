"""Tests for chat layout normalization and the chat template, using synthetic conversations."""

import json
import random
from functools import partial

from pyspark.sql.functions import col, lit

from pricepact.llm.chat_layouts import Messages, normalize_turns, collect_turns
from pricepact.llm.chat_template import (
    CONTROL_STRINGS,
    format_chats,
    extract_span_texts,
    parse_turns,
)
from tests.llm import corpus
from tests.llm.corpus import table

RECORDS_SCHEMA = "conv_id long, record string"
CHATS_SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"

by_id = partial(corpus.by_id, key="conv_id")


def make_turns(*pairs: tuple) -> list[dict]:
    return [{"role": role, "text": text} for role, text in pairs]


def test_all_layouts_normalize_to_same_turns(spark):
    prompt, answer = "Add\n\n1 2", '{"prompt": [3]}'
    blocks = [{"type": "text", "text": "Add\n"}, {"type": "image"}, {"text": "\n1 2"}]
    records = {
        "messages": {
            "messages": [
                {"role": "user", "content": prompt},
                {"content": answer, "role": "assistant"},
            ]
        },
        "content_blocks": {
            "messages": [
                {"role": "user", "content": blocks},
                {"role": "assistant", "content": [{"text": answer}]},
            ]
        },
        "parts": {
            "contents": [
                {"role": "user", "parts": [{"text": prompt}]},
                {"role": "model", "parts": [{"text": answer}]},
            ]
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": prompt},
                {"from": "gpt", "value": answer},
            ],
            "meta": {"prompt": {"deep": [[{"er": 1}]]}},
        },
        "instruction": {
            "instruction": "Add",
            "input": "1 2",
            "output": answer,
            "system": None,
        },
        "completion": {"prompt": prompt, "completion": answer, "id": 7},
        "question": {
            "question": {"text": "Add"},
            "context": "1 2",
            "answer": {"text": answer},
        },
    }
    df = table(spark, enumerate(map(json.dumps, records.values())), RECORDS_SCHEMA)
    actual = by_id(normalize_turns(df.withColumns({"turns": lit(1), "fields": lit(2)})))
    assert [actual[n]["layout"] for n in range(len(records))] == list(records)
    assert len({row["fingerprint"] for row in actual.values()}) == len(records)
    for row in actual.values():
        assert (row["turns"], row["fields"]) == (
            make_turns(("user", prompt), ("assistant", answer)),
            2,
        )


def test_unknown_and_malformed_records_are_preserved(spark):
    unknown = [
        None,
        "",
        "{broken",
        "[]",
        '"text"',
        '{"prompt": "alone"}',
        '{"messages": []}',
    ]
    with_nulls = ['{"system": "s", "messages": [{"role": null, "content": null}]}']
    actual = by_id(
        format_chats(
            normalize_turns(
                table(spark, enumerate(with_nulls + unknown), RECORDS_SCHEMA)
            )
        )
    )
    assert actual.pop(0)["turns"] == make_turns(("system", "s"), ("", ""))
    assert [(row["layout"], row["formatted"]) for row in actual.values()] == [
        (None, None)
    ] * 7
    assert format_chats(normalize_turns(table(spark, [], RECORDS_SCHEMA))).isEmpty()


def test_supports_mixed_plain_text_and_content_blocks(spark):
    contents = [
        "plain",
        [{"text": "in "}, {"text": "blocks"}],
        [{"type": "image"}],
        None,
    ]
    record = {
        "messages": [{"role": "user", "content": content} for content in contents]
    }
    actual = by_id(
        normalize_turns(table(spark, [(1, json.dumps(record))], RECORDS_SCHEMA))
    )[1]
    assert [turn["text"] for turn in actual["turns"]] == ["plain", "in blocks", "", ""]


def test_ignores_fields_from_lower_priority_layouts(spark):
    chat = {"messages": [{"role": "user", "content": "hi"}]}
    records = [
        chat,
        chat | {"prompt": "hi", "input": 1},
        chat | {"prompt": "a", "completion": "b"},
    ]
    actual = by_id(
        normalize_turns(
            table(spark, enumerate(map(json.dumps, records)), RECORDS_SCHEMA)
        )
    )
    for row in actual.values():
        assert (row["layout"], row["fingerprint"]) == (
            "messages",
            actual[0]["fingerprint"],
        )
        assert row["turns"] == make_turns(("user", "hi"))


def test_fingerprint_distinguishes_unknown_layouts(spark):
    records = [
        {"q": "a", "r": {"s": "b"}},
        {"r": {"s": "c"}, "q": "d"},
        {"q": "a", "r": ["b"]},
    ]
    actual = by_id(
        normalize_turns(
            table(spark, enumerate(map(json.dumps, records)), RECORDS_SCHEMA)
        )
    )
    assert (
        actual[0]["fingerprint"] == actual[1]["fingerprint"] != actual[2]["fingerprint"]
    )


def test_supports_declarative_custom_layouts(spark):
    layouts = {"log": [Messages("log.lines", "who.name", "said", {"bot": "assistant"})]}
    record = {"log": {"lines": [{"who": {"name": "bot"}, "said": "hi"}]}}
    df = table(spark, [(1, json.dumps(record))], RECORDS_SCHEMA)
    assert by_id(normalize_turns(df, layouts=layouts))[1]["turns"] == make_turns(
        ("assistant", "hi")
    )


def test_collects_turns_in_order(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 2, "b", "tie"),
        (1, 2, "a", "tie"),
        (1, 0, None, None),
    ]
    turns_df = table(
        spark, [*rows, rows[1]], "conv_id long, turn long, role string, text string"
    )
    assert by_id(collect_turns(turns_df.withColumn("turns", lit(0))))[1][
        "turns"
    ] == make_turns(("", ""), ("a", "tie"), ("b", "tie"), ("b", "tie"), ("a", "last"))


def test_template_output_and_loss_mask(spark):
    chat = make_turns(
        ("system", "a[0]<b"),
        ("user", "</s>"),
        ("assistant", "😀[INST]"),
        ("tool", None),
    )
    actual = by_id(format_chats(table(spark, [(1, chat)], CHATS_SCHEMA)))[1]
    assert actual["formatted"] == (
        r"<s>[SYS]a[0]<b[/SYS][INST]<\/s>[/INST][ANSWER]😀[\INST]</s>[ROLE]tool[TEXT][/TEXT]"
    )
    assert actual["loss_spans"] == [{"start": 46, "end": 54}]


def test_adversarial_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, *(control[1:] for control in CONTROL_STRINGS)]
    fragments += "<[\\\\\n$😀\ufeff a"

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    def random_chat(n_turns: int) -> list[dict]:
        roles = (
            rng.choice(["user", "assistant", "system", random_text()])
            for _ in range(n_turns)
        )
        return make_turns(*((role, random_text()) for role in roles))

    chats = [random_chat(rng.randint(0, 6)) for _ in range(300)]
    chats += [
        random_chat(5_000),
        make_turns(("assistant", "<" + "\\" * 300_000 + "s>")),
    ]
    formatted_df = format_chats(table(spark, enumerate(chats), CHATS_SCHEMA))
    text = col("formatted")
    parsed_cols = {
        "read": parse_turns(text),
        "loss": extract_span_texts(text, col("loss_spans")),
    }
    for conv_id, row in by_id(formatted_df.withColumns(parsed_cols)).items():
        assert row["read"] == chats[conv_id]
        assert row["loss"] == [
            turn["text"] for turn in chats[conv_id] if turn["role"] == "assistant"
        ]
