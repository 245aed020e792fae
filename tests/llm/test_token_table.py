"""The table of known words gives the ids of encoding each text whole, also when it starts anew."""

import numpy as np
import pyarrow as pa

from plover.llm.tokens import WordTokenizer, tokenizer_text


def test_ids_do_not_depend_on_the_table():
    definition = tokenizer_text("word_bpe_49k.json")
    # Made-up texts that share some words.
    texts = [" ".join(f"word{i % 7} Été, {chr(97 + i % 26)}x{i}. it's" for i in range(k, k + 9)) for k in range(60)] + [None, "", "  "]
    whole = WordTokenizer(definition)._whole.encode_batch([t or "" for t in texts], add_special_tokens=False)
    for table_words, slice_bytes in ((1 << 20, 1 << 20), (20, 300), (1 << 20, 300)):
        tokenizer, got = WordTokenizer(definition, table_words=table_words), []
        for _ in range(2):
            for _, _, ids, offsets in tokenizer.encode(pa.array(texts), slice_bytes):
                got += [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert got == [e.ids for e in whole] * 2
