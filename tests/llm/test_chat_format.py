"""Formatted conversations read back exactly; the mask covers the assistant's texts."""

import hashlib

from starloom.llm import chat_format
from starloom.llm.chat_format import default_tokenizer, escape, format_conversations, summarize, unescape

# Chat turns made up for the test.
CHATS = {
    1: [("system", "Be kind."), ("user", "hi\n"), ("assistant", " \n hello  "), ("assistant", "again"), ("user", "")],
    2: [("user", "<|end|> <\\|turn|> <|"), ("assistant", "<|text|>é😀<|endoftext|></s>\\")],
    3: [("assistant", None), ("user", "no reply")],
    None: [(None, "who?"), ("assistant", "日本語 <\\\\|x")],
}


def test_escape_is_reversible():
    for text in ["<|", "<\\|", "a<\\\\|b<||", "<", "|", "\\<|\\"]:
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def check(spark):
    rows = [(c, i, role, text, "clash") for c, turns in CHATS.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string").repartition(5)
    got = {r.conv_id: r for r in summarize(format_conversations(turns, default_tokenizer())).collect()}
    assert set(got) == set(CHATS)
    for conv, said in CHATS.items():
        whole = "".join(f"{role or ''}\n{text or ''}\n" for role, text in said)
        loss = "".join(text or "" for role, text in said if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.loss_chars) == (len(said), len(loss))
        assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert format_conversations(turns.limit(0), default_tokenizer()).count() == 0


def test_turns_and_loss_read_back(spark):
    check(spark)


def test_tokens_of_whole_conversation_cover_its_text(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "one two  three\n\n é")], "conv_id int, turn int, role string, text string")
    r = format_conversations(turns, default_tokenizer()).first()
    assert r.token_start[0] == 0 and r.token_end[-1] == len(r.formatted)
    assert all(b >= a for a, b in zip(r.token_end, r.token_start[1:]))
    assert [r.loss[0], r.loss[-1]] == [False, False] and any(r.loss)


def test_long_conversations_come_in_parts():
    """Parts of a conversation follow each other and keep every turn."""
    import json
    import pyarrow as pa

    raw = open(default_tokenizer().removeprefix("file://")).read()
    assert json.loads(raw)
    text = "word " * 90_000
    batch = pa.RecordBatch.from_pylist([{"conv": 1, "role": "user", "text": text} for _ in range(6)] + [{"conv": 2, "role": "user", "text": "x"}])
    made = [r for b in chat_format._format(iter([batch]), raw, "assistant") for r in b.to_pylist()]
    assert [(r["conv"], r["part"]) for r in made] == [(1, 0), (1, 1), (2, 0)]
    assert sum(len(chat_format.read_turns(r["formatted"])) for r in made) == 7
