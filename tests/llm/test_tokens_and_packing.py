"""Token ids against the tokenizer itself, and packing as an exact round trip."""

from __future__ import annotations

import os
import struct
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from plover.llm.packing import pack
from plover.llm.token_counts import count_tokens
from plover.llm.tokens import WordTokenizer, tokenizer_text

# Made-up texts with odd white space, case, accents, control strings and long words.
TEXTS = ["", None, "  lead and trail ", "É È Ñ ß ẞ İstanbul K ΣΑΣ don't we'll x.y. a., b,.", "<|endoftext|> a<|startoftext|>b", "1,234 ½ é x\x1cq\x85r",
         "日本語 тест ،", "\t\n\r\x0b\x0ca b", "Word. WORD, w'S ª º µ ÿ", "word " * 5000, "x" * 3000, "same", "same"]


def test_ids_equal_the_tokenizers(spark):
    definition = tokenizer_text("word_bpe_49k.json")
    plain = Tokenizer.from_str(definition)
    for size in (50, 1_000_000):
        for row, end, ids, offsets in WordTokenizer(definition).encode(pa.array(TEXTS, pa.string()), size):
            for k in range(row, end):
                want = plain.encode(TEXTS[k] or "", add_special_tokens=False).ids
                assert ids[offsets[k - row] : offsets[k - row + 1]].tolist() == want


def test_ids_of_many_distinct_words(spark):
    """Made-up words, more than are encoded at a time, some with accents or odd separators."""
    definition = tokenizer_text("word_bpe_49k.json")
    plain, odd = Tokenizer.from_str(definition), ["", "é", "Ÿ", "\x1d", "\u2028", "\x85", ".", ",", "-é"]
    text = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}{odd[i % 9]}" for i in range(17_000))
    (_, _, ids, offsets), = WordTokenizer(definition).encode(pa.array([text, None]))
    assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
    assert offsets.tolist() == [0, len(ids), len(ids)]


def test_pieces_tile_documents_and_sequences(spark):
    definition = tokenizer_text("word_bpe_49k.json")
    plain = Tokenizer.from_str(definition)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, start string").repartition(3)
    rows = pack(docs, definition, end_id=2, capacity=256).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        texts[r.doc_id].append((r.start, r.length, struct.unpack(f"<{r.length}I", r.ids), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted(texts[i])
        assert [x for p in pieces for x in p[2]] == want
        assert [p[0] for p in pieces] == np.cumsum([0, *(p[1] for p in pieces)])[:-1].tolist()
        assert {p[3] for p in pieces} == {len(want)}
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0, *(p[1] for p in parts)])[:-1].tolist()
        length = sum(p[1] for p in parts)
        assert length <= 256 and length & (length - 1) == 0  # never any padding
    assert pack(docs.where("false"), definition, end_id=2).count() == 0


def test_token_files_counted_across_blocks(spark, tmp_path):
    files = {"a": [5, 9, 9, 1, 2, 3, 4, 5, 6, 7, 8, 9, 1], "b": [9], "c": [1, 2], "d": []}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u4").tobytes())
    paths = spark.createDataFrame([(str(tmp_path / n),) for n in (*files, "a")] + [(None,)], "path string")
    want = [("a", 0, 0, 1, True), ("a", 1, 2, 0, True), ("a", 2, 3, 8, True), ("a", 3, 12, 1, False), ("b", 0, 0, 0, True), ("c", 0, 0, 2, False)]
    for block in (8, 12, 1 << 20):
        got = sorted((os.path.basename(r[0]), *r[1:]) for r in count_tokens(paths, separator=9, block_bytes=block).collect())
        assert got == want
