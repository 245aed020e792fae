"""A text's restored words don't depend on the texts beside it."""

import itertools

import pyarrow as pa

from plover.llm.toxicity import restored_words

# Made-up texts with disguised letters, signs and punctuation at their borders.
TEXTS = ["$tupid cow", "1 dog", "ab", "", None, "aa", "a", "((((\"!idiot!\")))).....", "!!!!", "i d i o t", "é$", "st0p"]


def _words(texts):
    """The plain and restored words of each text."""
    found = [([], []) for _ in texts]
    plain, owner, again, owner_again = restored_words(pa.array(texts, pa.string()), lambda word: f"<{word}>")
    for which, (words, of) in enumerate(((plain, owner), (again, owner_again))):
        for text, a, b in zip(of, words.starts, words.ends, strict=True):
            found[text][which].append(words.data[a:b].tobytes().decode())
    return found


def test_words_are_the_same_alone_together_and_reordered():
    alone = [_words([text])[0] for text in TEXTS]
    assert alone[0] == (["cow"], ["<$tupid>"]) and alone[7] == (["idiot"], []) and alone[1][1] == []
    for order in itertools.islice(itertools.permutations(range(len(TEXTS))), 0, 100_000, 997):
        assert _words([TEXTS[i] for i in order]) == [alone[i] for i in order]
    assert _words([]) == []
