"""Format conversations for training, with a loss mask that follows the tokens.

A conversation is written out whole, encoded once with character offsets, and its mask is
found by meeting two sorted lists of spans, turns and tokens, with binary search.  Control
strings stand between turns as special tokens; the same strings inside a text are escaped,
so they cannot end a turn and the formatted text can be read back.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: A conversation longer than this many characters is returned in several parts, cut between turns.
PART_CHARS = 1 << 20


def escape(text: str) -> str:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation holds."""
    turns = [t.split(TEXT) for t in formatted.split(TURN)[1:]]
    return [(unescape(role), unescape(text.removesuffix(END))) for role, text in turns]


def loss_texts(formatted: str, spans: list[tuple[int, int]]) -> list[str]:
    """The original texts under a loss mask given as character spans of tokens."""
    merged: list[list[int]] = []
    for a, b in spans:
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(b, merged[-1][1])
        else:
            merged.append([a, b])
    return [unescape(formatted[a:b]) for a, b in merged]


class Formatter:
    """Encodes formatted conversations with a tokenizer file."""

    def __init__(self, tokenizer: str):
        from tokenizers import AddedToken, Tokenizer, processors

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        self.tokenizer.add_special_tokens([AddedToken(t, normalized=False) for t in (TURN, TEXT, END)])

    def encode(self, turns: list[tuple[str, str]], train_on: str) -> dict:
        """One conversation: its text, tokens, their spans, and which of them count for the loss."""
        pieces, spans, at = [], [], 0
        for role, text in turns:
            head, body = TURN + escape(role) + TEXT, escape(text)
            if role == train_on:
                spans.append((at + len(head), at + len(head) + len(body)))
            pieces += [head, body, END]
            at += len(head) + len(body) + len(END)
        formatted = "".join(pieces)
        encoded = self.tokenizer.encode(formatted, add_special_tokens=False)
        start, end = np.array(encoded.offsets, np.int32).reshape(-1, 2).T
        loss = np.zeros(len(start), bool)
        for a, b in spans:  # tokens that end after the turn's start and start before its end
            loss[np.searchsorted(end, a, side="right") : np.searchsorted(start, b)] = True
        return {"formatted": formatted, "token_ids": encoded.ids, "token_start": start, "token_end": end, "loss": loss}


def _format(batches: Iterator[pa.RecordBatch], tokenizer: str, train_on: str) -> Iterator[pa.RecordBatch]:
    formatter = Formatter(tokenizer)
    made: list[dict] = []
    held, part, turns, size = None, 0, [], 0

    def close() -> None:
        nonlocal turns, size, part
        made.append({"conv": held, "part": part, **formatter.encode(turns, train_on)})
        turns, size, part = [], 0, part + 1

    def rows() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pylist(made, schema=kind)
        made.clear()
        return batch

    kind, started = None, False
    for batch in batches:
        kind = pa.schema([("conv", batch.schema.field("conv").type), *_OUT])
        for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if started and (conv != held or size > PART_CHARS):
                close()
                if len(made) >= 200 or sum(len(m["formatted"]) for m in made[-1:]) > PART_CHARS:
                    yield rows()
            if not started or conv != held:
                held, part, started = conv, 0, True
            turns.append((role or "", text or ""))
            size += len(turns[-1][1])
    if started:
        close()
        yield rows()


_OUT = [
    ("part", pa.int32()), ("formatted", pa.string()), ("token_ids", pa.list_(pa.int32())),
    ("token_start", pa.list_(pa.int32())), ("token_end", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_())),
]


def format_conversations(turns: DataFrame, tokenizer_path: str, train_on: str = "assistant") -> DataFrame:
    """Conversations as token ids with a loss mask on the texts of one role.

    Takes rows of ``conv_id``, ``turn``, ``role`` and ``text``.  Returns ``conv_id``, ``part``,
    ``formatted``, ``token_ids``, ``token_start``, ``token_end`` (characters) and ``loss``.  One
    row per conversation; only ones longer than ``PART_CHARS`` come in several parts, which stay
    in order and in one partition, so no task ever holds a whole huge conversation.

    Null texts and roles are empty.  Rows without a conversation id form one conversation.
    Repeated rows are repeated turns; turns with the same number are ordered by role and text.
    Other columns are not read.  An empty table gives an empty result.
    """
    spark = turns.sparkSession
    tokenizer = spark.sparkContext.broadcast(bytes(spark.read.format("binaryFile").load(tokenizer_path).first().content).decode())
    source = turns.select(F.col("conv_id").alias("conv"), "turn", "role", "text")
    dealt = source.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").select("conv", "role", "text")
    schema = (
        f"conv {source.schema['conv'].dataType.simpleString()}, part int, formatted string, token_ids array<int>, "
        "token_start array<int>, token_end array<int>, loss array<boolean>"
    )
    return dealt.mapInArrow(lambda b: _format(b, tokenizer.value, train_on), schema).withColumnRenamed("conv", "conv_id")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_tokens", "n_loss_tokens"]
    state: list = []

    def row() -> dict:
        return dict(zip(names, [x.hexdigest() if hasattr(x, "hexdigest") else x for x in state]))

    kind = None
    for batch in batches:
        kind = pa.schema([(n, pa.string() if "sha" in n else pa.int64()) for n in names])
        kind = kind.set(0, pa.field("conv_id", batch.schema.field("conv_id").type))
        done = []
        for r in batch.to_pylist():
            if r["part"] == 0:
                if state:
                    done.append(row())
                state = [r["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0, 0]
            turns = read_turns(r["formatted"])
            state[1] += len(turns)
            for role, text in turns:
                state[2].update(f"{role}\n{text}\n".encode())
            for text in loss_texts(r["formatted"], [(a, b) for a, b, on in zip(r["token_start"], r["token_end"], r["loss"]) if on]):
                state[3] += len(text)
                state[4].update(text.encode())
            state[5] += len(r["formatted"])
            state[6] += len(r["token_ids"])
            state[7] += sum(r["loss"])
        yield pa.RecordBatch.from_pylist(done, schema=kind)
    if state:
        yield pa.RecordBatch.from_pylist([row()], schema=kind)


def summarize(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text and mask.

    Takes the result of ``format_conversations`` as it is, without another shuffle.  Returns per
    conversation: ``n_turns``, ``turns_sha256`` (role, line break, text, line break per turn),
    ``loss_chars``, ``loss_sha256``, ``formatted_chars``, ``n_tokens`` and ``n_loss_tokens``.
    """
    conv = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        _digests,
        f"conv_id {conv}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint, n_tokens bigint, n_loss_tokens bigint",
    )


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
