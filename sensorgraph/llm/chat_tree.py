"""Chat conversations as token trees: shared first turns are written, and learned from, once.

A sequence holds a tree of turns, depth first. Each node knows its first position and the intervals of
its ancestors, which with its own earlier tokens are all that its tokens may attend to. So every branch
sees exactly its own conversation.

A turn is written ``<|turn|>role<|text|>text<|end|>``. Inside role and text, every ``<`` that stands before
any number of backslashes and a ``|`` gets one more backslash, so no text can hold a mark, and reading back
takes one away.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorgraph.llm.tokens import tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 65_536  # a tree that grows beyond it goes on in a new sequence, which repeats the open path
SEQUENCE_CONVERSATIONS = 20_000  # of equal conversations, which add no tokens, one sequence lists that many
LEARNED_ROLE = "assistant"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
NODE = "struct<start:int,end:int,parent:int,position:int,loss_start:int,loss_end:int,attend:array<struct<start:int,end:int>>>"
TREES = f"ids binary, nodes array<{NODE}>, conversations array<struct<conv_id:bigint,leaf:int>>"


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@functools.cache
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return tokenizer


class _Sequence:
    """The tree being written."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.ids, self.nodes, self.conversations = tokenizer, [], [], []

    def _add(self, text: str) -> int:
        self.ids += self.tokenizer.encode(text, add_special_tokens=False).ids
        return len(self.ids)

    def add_turn(self, parent: int, role: str, text: str) -> int:
        above = self.nodes[parent] if parent >= 0 else None
        start = len(self.ids)
        loss_start = self._add(TURN + escaped(role) + TEXT)
        loss_end = self._add(escaped(text))
        end = self._add(END)
        attend = []
        if above:
            attend = [dict(x) for x in above["attend"]]
            if attend and attend[-1]["end"] == above["start"]:
                attend[-1]["end"] = above["end"]
            else:
                attend.append({"start": above["start"], "end": above["end"]})
        if role != LEARNED_ROLE:
            loss_end = loss_start
        position = above["position"] + above["end"] - above["start"] if above else 0
        self.nodes.append({"start": start, "end": end, "parent": parent, "position": position, "loss_start": loss_start, "loss_end": loss_end, "attend": attend})
        return len(self.nodes) - 1

    def row(self) -> dict:
        return {"ids": np.array(self.ids, "<u4").tobytes(), "nodes": self.nodes, "conversations": self.conversations}


def chat_trees(conversations: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS, most_listed: int = SEQUENCE_CONVERSATIONS) -> DataFrame:
    """Token trees of all conversations (conv_id, turn, role, text; one row per turn).

    Returns ``ids`` (little-endian 32-bit), ``nodes`` and, for each conversation, the node of its last turn.
    A node has its tokens' start and end, parent (-1: none), position of its first token, the part to learn
    (the assistant's text) and the ancestors' intervals. Turns are ordered by turn, then role and text; a
    null role or text is empty, and repeated rows are repeated turns. A null conv_id is a conversation.

    Conversations are sorted by their turns, then conv_id, so those that begin alike stand next to each other, and dealt
    to tasks by range: a first turn or a whole conversation that a third of them share is spread over many tasks, each of which
    writes it once for every ``most_listed`` conversations. A conversation is one training example, so its turns do meet in one task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.select("conv_id", turn.alias("one")).groupBy("conv_id").agg(F.array_sort(F.collect_list("one")).alias("turns"))
    keys = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    ordered = whole.withColumn("keys", keys).repartitionByRange("keys", "conv_id").sortWithinPartitions("keys", "conv_id").select("conv_id", "turns")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("ids", pa.binary()),
            ("nodes", pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "end", "parent", "position", "loss_start", "loss_end")] + [("attend", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))),
            ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("leaf", pa.int32())]))),
        ])
        text_tokenizer = _tokenizer(tokenizer)
        tree, path = _Sequence(text_tokenizer), []  # path: (role, text, node) of the last conversation
        for batch in batches:
            for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                turns = [(t["role"], t["text"]) for t in turns]
                shared = 0
                while shared < min(len(path), len(turns)) and path[shared][:2] == turns[shared]:
                    shared += 1
                if tree.nodes and (not shared or len(tree.ids) > most or len(tree.conversations) >= most_listed):
                    yield pa.RecordBatch.from_pylist([tree.row()], schema)
                    tree, shared = _Sequence(text_tokenizer), 0
                path = path[:shared]
                for role, text in turns[shared:]:
                    path.append((role, text, tree.add_turn(path[-1][2] if path else -1, role, text)))
                tree.conversations.append({"conv_id": conv_id, "leaf": path[-1][2]})
        if tree.nodes:
            yield pa.RecordBatch.from_pylist([tree.row()], schema)

    return ordered.mapInArrow(write, TREES)


def read_conversations(trees: DataFrame, tokenizer: str) -> DataFrame:
    """Every conversation read back from the trees' tokens alone.

    Returns conv_id, turns (role and text), learned (all text that is learned from) and formatted.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _tokenizer(tokenizer)
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        schema = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(turn)), ("learned", pa.string()), ("formatted", pa.string())])
        for batch in batches:
            for row in batch.to_pylist():
                ids, nodes = np.frombuffer(row["ids"], "<u4"), row["nodes"]
                decoded: dict[tuple[int, int], str] = {}

                def text(start: int, end: int) -> str:
                    if (start, end) not in decoded:
                        decoded[start, end] = decoder.decode(ids[start:end].tolist(), skip_special_tokens=False)
                    return decoded[start, end]

                for conversation in row["conversations"]:
                    path, at = [], conversation["leaf"]
                    while at >= 0:
                        path.append(nodes[at])
                        at = nodes[at]["parent"]
                    path.reverse()
                    formatted = "".join(text(n["start"], n["end"]) for n in path)
                    turns = [one.split(TEXT) for one in formatted.removeprefix(TURN).removesuffix(END).split(END + TURN)]
                    yield pa.RecordBatch.from_pylist([{
                        "conv_id": conversation["conv_id"],
                        "turns": [{"role": unescaped(role), "text": unescaped(said)} for role, said in turns],
                        "learned": "".join(unescaped(text(n["loss_start"], n["loss_end"])) for n in path if n["loss_end"] > n["loss_start"]),
                        "formatted": formatted,
                    }], schema)

    return trees.mapInArrow(read, "conv_id long, turns array<struct<role:string,text:string>>, learned string, formatted string")


def formatted_conversations(conversations: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Digests of every conversation as read back from its token tree."""
    path = tokenizer or tokenizer_path(BYTE_TOKENIZER)
    back = read_conversations(chat_trees(conversations, path), path)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
