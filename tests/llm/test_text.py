"""Word splitting and hashing agree with regular expressions over odd texts."""

import random
import re

import pyarrow as pa
import pytest

from marquee.llm.text import blocks, byte_table, hash_words, split_words, window_hashes

ODD = [None, "", "  ", "x" * 3000]


def random_texts():
    rng = random.Random(1)
    return ODD + ["".join(rng.choice("aB1é漢 \t\n.-\x00\x7f{Z_") for _ in range(rng.randrange(60))) for _ in range(300)]


def lower_ascii(s):
    return "".join(c.lower() if c.isascii() else c for c in s)


@pytest.mark.parametrize("alphanumeric, pattern", [(True, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), (False, r"[^\x20\x09-\x0D]+")])
def test_words(alphanumeric, pattern):
    texts = random_texts()
    words = split_words(pa.array(texts), byte_table(True, alphanumeric))
    want = [re.findall(pattern, lower_ascii(t or "")) for t in texts]
    each = [words.text[a:b].tobytes().decode() for a, b in zip(words.start, words.end)]
    assert [each[words.first[d] : words.first[d + 1]] for d in range(len(texts))] == want
    assert len(set(hash_words(words).tolist())) == len(set(each))


def test_windows_stay_in_their_text():
    texts = ["a b c", None, "a b", "b c a b c"]
    words = split_words(pa.array(texts), byte_table(False, False))
    at, hashes = window_hashes(hash_words(words), words.first, 3)
    assert at.tolist() == [0, 5, 6, 7]
    assert hashes[0] == hashes[3] and len(set(hashes.tolist())) == 3


def test_blocks_cover_every_text_once():
    texts = pa.array(random_texts())
    parts = list(blocks(texts, 500))
    assert [i for p in parts for i in range(p.start, p.stop)] == list(range(len(texts)))
    assert list(blocks(pa.array([], pa.string()))) == []
