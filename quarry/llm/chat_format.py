"""Chat formatting for training: conversations packed as prefix trees.

Conversations that begin with the same turns share them. Sorting by turn hashes brings them next to each other, and each
packed row holds one such tree, or several, written depth first: a shared turn's text stands there once. Every turn
carries the position of its first character within its conversation and the intervals of the row's text that it may
attend to, which are its ancestors.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, END = "<|im_start|>", "<|im_end|>"
_OPENING, _GUARDED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")

_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_NODE = pa.struct([("parent", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()),
                   ("loss", _SPAN), ("attends", pa.list_(_SPAN))])
_PACKED = pa.schema([("text", pa.string()), ("turns", pa.list_(_NODE)),
                     ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())])))])
_PACKED_TYPE = ("text string, turns array<struct<parent:int,start:int,end:int,position:int,"
                "loss:struct<start:int,end:int>,attends:array<struct<start:int,end:int>>>>,"
                "conversations array<struct<conv_id:long,last_turn:int>>")


def escape(text: str) -> str:
    """Puts a backslash into every "<|", with or without backslashes, so that no control string is left."""
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _GUARDED.sub(r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


class _Tree:
    """One packed row while it is being written."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.size = 0
        self.nodes: list[dict] = []
        self.members: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conv_id: int | None, turns: list[tuple[str, str]], trained_role: str) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            parent = self.path[-1][1] if self.path else -1
            head, body = f"{TURN}{_escape_role(role)}\n", escape(text)
            start, loss = self.size, self.size + len(head)
            above = self.nodes[parent] if self.path else None
            attends = list(above["attends"]) if above else []
            if above and attends and attends[-1]["end"] == above["start"]:
                attends[-1] = {"start": attends[-1]["start"], "end": above["end"]}
            elif above:
                attends.append({"start": above["start"], "end": above["end"]})
            self.parts += [head, body, f"{END}\n"]
            self.size = loss + len(body) + len(END) + 1
            self.nodes.append({
                "parent": parent, "start": start, "end": self.size, "attends": attends,
                "position": above["position"] + above["end"] - above["start"] if above else 0,
                "loss": {"start": loss, "end": loss + len(body) if role == trained_role else loss}})
            self.path.append(((role, text), len(self.nodes) - 1))
        self.members.append({"conv_id": conv_id, "last_turn": self.path[-1][1]})

    def row(self) -> dict:
        return {"text": "".join(self.parts), "turns": self.nodes, "conversations": self.members}


def pack_conversations(conversations: DataFrame, *, trained_role: str = "assistant",
                       row_chars: int = 200_000) -> DataFrame:
    """Packed rows (text, turns, conversations) from rows (conv_id, turn, role, text).

    A row is closed once it holds ``row_chars`` characters; a prefix that very many conversations share is written again
    in the next one, so no group has to fit into one task. Turns are ordered by number, then role and text; repeated
    rows are turns of their own, missing roles and texts are empty, and rows without an id are one conversation. One
    conversation has to fit into memory.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    keyed = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _Tree()
        for batch in batches:
            for conv_id, turns in zip(batch["conv_id"], batch["turns"], strict=True):
                tree.add(conv_id.as_py(), [(t["role"], t["text"]) for t in turns.as_py()], trained_role)
                if tree.size >= row_chars:
                    yield pa.RecordBatch.from_pylist([tree.row()], _PACKED)
                    tree = _Tree()
        if tree.members:
            yield pa.RecordBatch.from_pylist([tree.row()], _PACKED)

    dealt = keyed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return dealt.select("conv_id", "turns").mapInArrow(packed, _PACKED_TYPE)


def read_conversation(text: str, turns: list[dict], last_turn: int) -> list[tuple[str, str, str]]:
    """Role, text and trained text of each turn on the way to ``last_turn``, parsed from a packed row."""
    found = []
    while last_turn >= 0:
        node = turns[last_turn]
        role, _, body = text[node["start"] + len(TURN) : node["end"] - len(END) - 1].partition("\n")
        trained = text[node["loss"]["start"] : node["loss"]["end"]]
        found.append((_unescape_role(role), unescape(body), unescape(trained)))
        last_turn = node["parent"]
    return found[::-1]


def conversation_digests(packed: DataFrame) -> DataFrame:
    """Reads every conversation back from packed rows: turns, trained characters, and checksums of both."""
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                text, turns, members = (batch[c][k].as_py() for c in ("text", "turns", "conversations"))
                rows = []
                for member in members:
                    own = read_conversation(text, turns, member["last_turn"])
                    trained, last = "".join(t for *_, t in own), turns[member["last_turn"]]
                    said = "".join(f"{role}\n{body}\n" for role, body, _ in own)
                    rows.append((member["conv_id"], len(own), hashlib.sha256(said.encode()).hexdigest(), len(trained),
                                 hashlib.sha256(trained.encode()).hexdigest(),
                                 last["position"] + last["end"] - last["start"]))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
                arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, columns)

    return packed.mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
