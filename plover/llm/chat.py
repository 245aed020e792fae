"""Format conversations as token ids, with a mask over what the assistant says.

Role and text of each turn are encoded on their own, and reserved ids are spliced in between, so no
text can ever produce one. Control strings inside texts are escaped as well, so the formatted text
reads back unambiguously. The loss mask is a running sum over the places where assistant texts begin
and end.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.tokens import spliced

#: Marks and their ids, placed behind the 50,257 ids of the byte-level vocabulary.
MARKS = {"<|turn|>": 50257, "<|text|>": 50258, "<|end|>": 50259}
_CONTROL = r"<\|\w+\|>|</?s>|\[/?INST\]|<</?SYS>>"
_ESCAPE, _UNESCAPE = re.compile(rf"(\\*)({_CONTROL})"), re.compile(rf"\\(\\*)({_CONTROL})")


def escape(text: str) -> str:
    """Put one more backslash before every control string."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def byte_tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def format_turns(rows: DataFrame, definition: str) -> DataFrame:
    """``conv_id``, ``ids`` and ``loss`` (a byte for each id: 1 for assistant text) of every turn.

    ``rows`` has conv_id, turn, role and text; others are ignored. A conversation is its rows in the
    order returned: by turn, then role and text where turns tie. They lie together in one partition,
    as separate rows, so a conversation of any length fits in memory. Repeated rows are turns of
    their own; a null role or text counts as empty, and a null conv_id is a conversation too.
    """
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(definition)
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                roles, texts = part.column(1).to_pylist(), part.column(2).to_pylist()
                runs = [[m] for m in MARKS.values()]
                runs += [e.ids for e in tokenizer.encode_batch([*map(escape, roles), *map(escape, texts)], add_special_tokens=False)]
                first = np.cumsum([0, *map(len, runs)])
                count = len(roles)
                turn = np.arange(count)
                order = np.stack([0 * turn, 3 + turn, 0 * turn + 1, 3 + count + turn, 0 * turn + 2], 1).ravel()
                ids, begins = spliced(np.concatenate([np.array(r, np.uint32) for r in runs]), first, order)
                change = np.zeros(len(ids) + 1, np.int64)
                spoken = np.flatnonzero(np.array(roles) == "assistant")
                np.add.at(change, begins[5 * spoken + 3], 1)
                np.add.at(change, begins[5 * spoken + 4], -1)
                loss = np.cumsum(change)[:-1].astype(np.uint8)
                cuts = begins[5 : 5 * count : 5]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array([x.tobytes() for x in np.split(v, cuts)], pa.binary()) for v in (ids.astype("<u4"), loss))],
                    ["conv_id", "ids", "loss"])

    turns = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return placed.mapInArrow(assemble, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, ids binary, loss binary")


def read_turns(ids: bytes, loss: bytes, tokenizer) -> tuple[str, str, str, int]:
    """Role, text, text under the mask and formatted length of one formatted turn."""
    numbers, mask = np.frombuffer(ids, "<u4"), np.frombuffer(loss, np.uint8)
    turn, text, end = (int(np.flatnonzero(numbers == m)[0]) for m in MARKS.values())
    decode = lambda part: tokenizer.decode(part.tolist(), skip_special_tokens=False)
    role, said = decode(numbers[turn + 1 : text]), decode(numbers[text + 1 : end])
    under = said if mask[text + 1 : end].all() and end > text + 1 else decode(numbers[mask == 1])
    return unescape(role), unescape(said), unescape(under), len(role) + len(said) + sum(map(len, MARKS))
