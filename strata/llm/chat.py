"""Chat formatting: turns become token ids with a loss mask, and back.

A turn reads ``[INST]role[/INST]text</s>``. The three control strings have
token ids of their own beyond the vocabulary. Role and text are encoded
separately as ordinary text, so nothing in them can turn into a control token.
Control strings that occur in a text are also escaped by a backslash, so the
printed form stays unambiguous. Every turn is formatted by itself; a
conversation is the concatenation of its turns in order.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROLS = ("[INST]", "[/INST]", "</s>")

#: Split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CONTROL = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROLS))


#: The tokenizer's split pattern needs stack for every character of a run of white space, so long runs are cut.
_LONG_GAP = re.compile(r"\s{1024}")


def escape(text: str) -> str:
    """Put a backslash after the first character of each control string; more are added to those that have some."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _CONTROL.sub(lambda m: m[0][0] + m[0][2:], text)


class ChatTokenizer:
    """Byte-level BPE with control tokens after the last id of the vocabulary."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.first_control = max(self.ranks.values()) + 1
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    def ids(self, text: str) -> list[int]:
        """Token ids of ordinary text of any length; decoding them gives the same text."""
        cuts = [0, *(m.end() for m in _LONG_GAP.finditer(text)), len(text)]
        return [i for a, b in zip(cuts, cuts[1:]) for i in self.encoding.encode_ordinary(text[a:b])]

    def encode(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """(ids, loss mask) of a turn; the mask covers the text and end of an assistant's turn."""
        header, body = (self.ids(escape(x)) for x in (role, text))
        control = self.first_control
        ids = np.array([control, *header, control + 1, *body, control + 2], np.int32)
        change = np.zeros(len(ids) + 1, np.int8)
        if role == "assistant":
            change[len(header) + 2], change[-1] = 1, -1
        return ids, np.cumsum(change[:-1], dtype=np.int8)

    def decode(self, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, str]:
        """(role, text, text under the mask, printed form) of a turn."""
        head, body = np.flatnonzero(ids == self.first_control + 1)[0], ids[:-1]
        header, text = (self.encoding.decode_bytes(x.tolist()).decode() for x in (body[1:head], body[head + 1:]))
        taught = body[mask[:-1] == 1]
        taught = unescape(self.encoding.decode_bytes(taught.tolist()).decode()) if len(taught) else ""
        return unescape(header), unescape(text), taught, f"{CONTROLS[0]}{header}{CONTROLS[1]}{text}{CONTROLS[2]}"


def format_turns(turns: DataFrame, vocabulary: str) -> DataFrame:
    """One row per turn: (conv_id, turn, input_ids, loss_mask).

    ``vocabulary`` is the path of a file with one base64 token and its rank
    per line. ``turns`` has the columns conv_id, turn, role and text. Null
    roles and texts count as empty. Repeated rows are formatted each; other
    columns are ignored; an empty table gives an empty result. Texts of any
    length are formatted whole; one text must fit a task's memory.
    """
    with open(vocabulary, "rb") as file:
        ranks = turns.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChatTokenizer(ranks.value)
        for batch in batches:
            done = [tokenizer.encode(r or "", t or "") for r, t in zip(batch["role"].to_pylist(), batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], pa.array([x for x, _ in done], pa.list_(pa.int32())),
                 pa.array([m for _, m in done], pa.list_(pa.int8()))], ["conv_id", "turn", "input_ids", "loss_mask"])

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    return rows.mapInArrow(encode, "conv_id long, turn long, input_ids array<int>, loss_mask array<byte>")


def read_conversations(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """One row per conversation, read back from its formatted turns.

    Columns: conv_id, n_turns, turns_sha256 (of role, newline, text, newline
    for each turn), loss_chars, loss_sha256 (of all text under the loss mask)
    and formatted_chars (length of the printed form). Turns are taken in the
    order of ``turn``, ties by token ids. A conversation streams through its
    task turn by turn and is never held whole.
    """
    with open(vocabulary, "rb") as file:
        ranks = formatted.sparkSession.sparkContext.broadcast(file.read())
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChatTokenizer(ranks.value)
        current, turns, taught, counts, done = None, None, None, [0, 0, 0], []

        def result() -> tuple:
            return current[0], counts[0], turns.hexdigest(), counts[1], taught.hexdigest(), counts[2]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for conversation, ids, mask in zip(batch["conv_id"].to_pylist(), batch["input_ids"], batch["loss_mask"]):
                if current != (conversation,):
                    if current:
                        done.append(result())
                    current, turns, taught, counts = (conversation,), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                role, text, loss, printed = tokenizer.decode(ids.values.to_numpy(), mask.values.to_numpy())
                turns.update(f"{role}\n{text}\n".encode())
                taught.update(loss.encode())
                counts = [counts[0] + 1, counts[1] + len(loss), counts[2] + len(printed)]
            if done:
                yield table(done)
                done = []
        if current:
            yield table([result()])

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "input_ids").mapInArrow(read, schema)
