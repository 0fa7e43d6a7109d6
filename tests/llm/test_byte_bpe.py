"""Byte-level BPE against the tiktoken library, through edits and in Spark."""

import hashlib
import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tickwise.llm import byte_bpe
from tickwise.llm.tables import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
RANKS = byte_bpe.parsed_ranks(open(PATH, encoding="ascii").read())
LIBRARY = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=RANKS, special_tokens={})
BPE = byte_bpe.ByteBpe(RANKS)

# Made up: white space of all kinds around words, contractions, digits, signs, accents and other scripts.
ODD = ["", " ", "  ", "   a", "a  ", "a \n b", "a\n\n b", "a \n", "x \t\ty", "  b", "it's we'll 's", "12 345", "…!? --", "déjà vu",
       "数据 を 학습", "é \U0001f600\U0001f600", "a" * 5000, "ab" * 3000 + " ", " " * 2000 + "b", "<|endoftext|>", "\x00\x01"]
_TEXTS = st.text(st.sampled_from("ab'sl \n\t1.é数 "), max_size=40) | st.text(max_size=30)


def _ids(text):
    return memoryview(BPE.encode(text)).cast("i").tolist()


@pytest.mark.parametrize("text", ODD, ids=range(len(ODD)))
def test_odd_texts(text):
    assert _ids(text) == LIBRARY.encode_ordinary(text)
    assert BPE.decode(_ids(text)) == text.encode()


@settings(max_examples=1500, deadline=None)
@given(_TEXTS)
def test_any_text(text):
    assert _ids(text) == LIBRARY.encode_ordinary(text)


@settings(max_examples=500, deadline=None)
@given(_TEXTS, st.lists(st.tuples(st.integers(0, 40), st.integers(0, 6), _TEXTS), max_size=5))
def test_edits_keep_the_tokens_right(text, edits):
    edited = byte_bpe.EditedText(BPE, text)
    for start, length, new in edits:
        start = min(start, len(edited.text))
        edited.replace(start, min(len(edited.text), start + length), new)
        assert edited.ids() == LIBRARY.encode_ordinary(edited.text)


def test_edits_of_a_long_piece_end_near_the_edit(monkeypatch):
    r = random.Random(1)
    text = "".join(r.choice("abcdeinrst") for _ in range(20_000))
    edited, found = byte_bpe.EditedText(BPE, text), []
    monkeypatch.setattr(BPE, "_filled", lambda piece, last, *rest, fill=BPE._filled: (before := len(last), out := fill(piece, last, *rest), found.append(len(out) - before))[1])
    edited.replace(9_000, 9_001, "zz")
    edited.append("tion")
    assert edited.ids() == LIBRARY.encode_ordinary(text[:9_000] + "zz" + text[9_001:] + "tion")
    assert sum(found) < 500


def test_other_patterns_and_ranks():
    small = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"aba": 257, b"ba": 258, b" a": 259, b"aa": 260, b"aaaa": 261}
    bpe, library = byte_bpe.ByteBpe(small, r"[^c]+|c"), tiktoken.Encoding("own", pat_str=r"[^c]+|c", mergeable_ranks=small, special_tokens={})
    r = random.Random(2)
    for _ in range(500):
        text = "".join(r.choice("aab c") for _ in range(r.randrange(30)))
        assert memoryview(bpe.encode(text)).cast("i").tolist() == library.encode_ordinary(text)
    with pytest.raises(ValueError):
        byte_bpe.ByteBpe({b"a": 0})


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_documents(spark, request, folder):
    docs = read_table(spark, request.getfixturevalue(folder), "documents")
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    rows = byte_bpe.encoding_digests(docs, PATH).collect()
    assert len(rows) == docs.count()
    for r in rows:
        ids = LIBRARY.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_rows_without_text_or_ids(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "a b", "y"), (None, "", None)], "doc_id long, text string, decoded string")
    rows = byte_bpe.encoded(docs, PATH).collect()
    assert [r.token_ids for r in rows] == [[], LIBRARY.encode_ordinary("a b"), []]
    assert byte_bpe.encoding_digests(docs, PATH).count() == 3
    assert byte_bpe.encoding_digests(docs.limit(0), PATH).count() == 0
    none = spark.createDataFrame([(None,)], "token_ids array<int>")
    assert byte_bpe.decoded(none, PATH).first().decoded is None
