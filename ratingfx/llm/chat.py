"""Chat conversations packed as prefix trees for training.

Conversations that begin with the same turns share these tokens. A pack holds one tree:
each turn's tokens stand there once, depth first, with position ids that continue those of
the turn before, and with the intervals of earlier tokens that they may attend to.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingfx.llm.batches import slices
from ratingfx.llm.byte_bpe import coding, rank_file

# Tokens of a pack; only a single longer conversation makes a larger one.
PACK_TOKENS = 65_536
LEARNT_ROLE = "assistant"

# Control strings of this template and of other common ones, by what follows their first character.
_CONTROL = r"(?:(?<=<)(?=\\*(?:\||/?s>))|(?<=\[)(?=\\*/?INST\])|(?<=\|)(?=\\*>))"
_ESCAPE = re.compile(_CONTROL)
_UNESCAPE = re.compile(_CONTROL + r"\\")

_SEGMENT = ("struct<start:int,body:int,body_end:int,end:int,position:int,learnt:boolean,"
            "ancestors:array<struct<start:int,end:int>>>")
PACK_SCHEMA = (f"tokens array<int>, positions array<int>, segments array<{_SEGMENT}>, "
               "conversations array<struct<conv_id:bigint,segment:int>>")


def escape(text: str) -> str:
    """``text`` with a backslash inside everything that looks like a control string."""
    return _ESCAPE.sub(r"\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub("", text)


class Pack:
    """One prefix tree under construction; conversations must come sorted by their turns."""

    def __init__(self, encode):
        self.encode = encode
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.segments: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            self._append(turn)
        self.conversations.append({"conv_id": conv_id, "segment": self.path[-1][1]})

    def _append(self, turn: tuple[str, str]) -> None:
        role, text = turn
        ancestors, position = [], 0
        if self.path:
            parent = self.segments[self.path[-1][1]]
            position = parent["position"] + parent["end"] - parent["start"]
            ancestors = [dict(a) for a in parent["ancestors"]]
            if ancestors and ancestors[-1]["end"] == parent["start"]:
                ancestors[-1]["end"] = parent["end"]
            else:
                ancestors.append({"start": parent["start"], "end": parent["end"]})
        start = len(self.tokens)
        # Parts are encoded apart, so the learnt tokens hold the text and nothing else.
        head, body, tail = map(self.encode, (f"<|{escape(role)}|>\n", escape(text), "<|end|>\n"))
        for part in (head, body, tail):
            self.tokens.extend(part)
        self.positions.extend(range(position, position + len(self.tokens) - start))
        self.segments.append({
            "start": start, "body": start + len(head), "body_end": start + len(head) + len(body), "end": len(self.tokens),
            "position": position, "learnt": role == LEARNT_ROLE, "ancestors": ancestors})
        self.path.append((turn, len(self.segments) - 1))

    def row(self) -> dict:
        return {"tokens": self.tokens, "positions": self.positions, "segments": self.segments,
                "conversations": self.conversations}


_INT = pa.int32()
_PACK_ARROW = pa.schema([
    ("tokens", pa.list_(_INT)), ("positions", pa.list_(_INT)),
    ("segments", pa.list_(pa.struct([*((n, _INT) for n in ("start", "body", "body_end", "end", "position")), ("learnt", pa.bool_()),
                                     ("ancestors", pa.list_(pa.struct([("start", _INT), ("end", _INT)])))]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("segment", _INT)])))])


def _packed(ranks, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coding(ranks.value)
        pack = Pack(code.encode_ordinary)
        for part in slices(batches):
            for conv_id, turns in zip(part.column("conv_id").to_pylist(), part.column("turns").to_pylist()):
                if len(pack.tokens) >= limit or len(pack.conversations) >= limit:
                    yield pa.RecordBatch.from_pylist([pack.row()], schema=_PACK_ARROW)
                    pack = Pack(code.encode_ordinary)
                pack.add(conv_id, [(t["role"], t["text"]) for t in turns])
        if pack.conversations:
            yield pa.RecordBatch.from_pylist([pack.row()], schema=_PACK_ARROW)

    return run


def pack_conversations(turns: DataFrame, ranks: bytes | None = None, limit: int = PACK_TOKENS) -> DataFrame:
    """Packs of the conversations in ``turns(conv_id, turn, role, text)``.

    Conversations are sorted by their turns and then their ids over ranges, so one very
    common first turn is spread over many packs and stands once in each. Turns are ordered by
    ``turn``, null ones last, then role and text; repeated rows are repeated turns. Null roles and texts
    are empty, and rows with a null conv_id are one conversation.
    """
    shared = turns.sparkSession.sparkContext.broadcast(ranks or rank_file())
    empty = F.lit("")
    last = F.lit(2**63 - 1)
    turn = F.struct(F.coalesce("turn", last).alias("turn"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.md5(F.concat_ws("\n", t["role"], t["text"])))
    ordered = whole.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.select("conv_id", "turns").mapInArrow(_packed(shared, limit), PACK_SCHEMA)


def _read(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coding(ranks.value)

        def text(ids: np.ndarray) -> str:
            return code.decode_bytes(ids.tolist()).decode("utf-8", "surrogatepass")

        for part in slices(batches, 1):
            pack = part.to_pylist()[0]
            tokens, positions = np.array(pack["tokens"], dtype=np.int32), np.array(pack["positions"])
            turns = []
            for s in pack["segments"]:
                role = text(tokens[s["start"]:s["body"]])[2:-3]
                turns.append((unescape(role), unescape(text(tokens[s["body"]:s["body_end"]])), len(text(tokens[s["start"]:s["end"]]))))
            at = {s["start"]: n for n, s in enumerate(pack["segments"])}
            rows = []
            for conversation in pack["conversations"]:
                last = pack["segments"][conversation["segment"]]
                # What the last turn may attend to, and itself, is the conversation.
                spans = [(a["start"], a["end"]) for a in last["ancestors"]] + [(last["start"], last["end"])]
                seen = np.concatenate([positions[a:b] for a, b in spans])
                if (seen != np.arange(len(seen))).any():
                    raise ValueError("position ids of a conversation have gaps")
                own = []
                for start, end in spans:
                    while start < end:
                        own.append(at[start])
                        start = pack["segments"][at[start]]["end"]
                said = "".join(f"{turns[n][0]}\n{turns[n][1]}\n" for n in own)
                learnt = "".join(turns[n][1] for n in own if pack["segments"][n]["learnt"])
                rows.append({
                    "conv_id": conversation["conv_id"], "n_turns": len(own), "turns_sha256": _digest(said),
                    "loss_chars": len(learnt), "loss_sha256": _digest(learnt), "formatted_chars": sum(turns[n][2] for n in own)})
            yield pa.RecordBatch.from_pylist(rows, schema=_READ_ARROW)

    return run


_READ_ARROW = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                         ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def read_packs(packs: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """What each conversation says when it is read back from its pack, as digests.

    A conversation is found by the attention intervals of its last turn, and its position
    ids are checked to count from 0 without gaps.
    """
    shared = packs.sparkSession.sparkContext.broadcast(ranks or rank_file())
    return packs.mapInArrow(_read(shared), "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                           "loss_sha256 string, formatted_chars long")
