import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tickwise.llm.token_files import (WORD_TOKENIZER, WordEncoder, document_tokens, read_token_files,
                                      token_digests, write_token_files)

PATH = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
WHOLE = Tokenizer.from_file(PATH)
ENCODER = WordEncoder(open(PATH, encoding="utf-8").read())


def whole_ids(text):
    return WHOLE.encode(text or "", add_special_tokens=False).ids


# Made-up texts: white space of all kinds, signs, composed and decomposed accents, control strings.
@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([" ", "\n", "\t", "\x1c", "\x85", "the", "The", "ÉCLE", "é", "ß", "Σς", "İ", "don't",
                                 ".", ",&&&", "42", "<|endoftext|>", "日本", "|", "ª", "x" * 120]), max_size=12))
def test_words_encode_as_the_whole_text_does(parts):
    text = "".join(parts)
    assert np.frombuffer(ENCODER.encode(text), "<u4").tolist() == whole_ids(text)


def expected(rows):
    out, start = [], 0
    for doc_id, text in rows:
        ids = [*whole_ids(text), 1]
        out.append((doc_id, start, len(ids), zlib.crc32(np.asarray(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_round_trip_of_odd_rows(spark):
    # Made-up rows: null and empty texts, a repeated id, a very long text, clashing column names.
    rows = [(5, "Fünf, five.", 0), (2, None, 0), (9, "", 0), (3, "b " * 30_000, 0), (5, "Ein Text", 0), (5, "Ein Text", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int")
    got = token_digests(docs, PATH).orderBy("start").collect()
    assert [tuple(r) for r in got] == expected(sorted((r[:2] for r in rows), key=lambda r: (r[0], r[1] or "")))


def test_empty_table(spark):
    assert token_digests(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []


def test_files_are_ordered_and_prune_by_id(spark, scratch):
    docs = spark.range(2000).selectExpr("1999 - id as doc_id", "concat('word ', id) as text")
    write_token_files(docs, f"{scratch}/orc", PATH)
    few = read_token_files(spark, f"{scratch}/orc").where("doc_id between 10 and 12")
    assert [r.doc_id for r in few.orderBy("start").collect()] == [10, 11, 12]
    assert "GreaterThanOrEqual(doc_id,10)" in few._jdf.queryExecution().toString()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shared_documents(spark, data_root, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = document_tokens(spark, f"{data_root}/{folder}").orderBy("start").collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())
    assert [tuple(r) for r in got] == expected(sorted(rows, key=key))


def test_tokenizers_that_keep_white_space_get_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    other, text = WordEncoder(open(path, encoding="utf-8").read()), "The cat's  naïve\n\n (ÉTÉ) 12ab"
    assert not other.by_word and ENCODER.by_word
    assert np.frombuffer(other.encode(text), "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_the_order_of_a_mixture_is_kept(spark, scratch):
    order = [(i * 7919) % 1000 for i in range(1000)] + [5, 5]
    docs = spark.createDataFrame([(i, f"word {i}") for i in order], "doc_id long, text string").coalesce(1)
    write_token_files(docs, f"{scratch}/orc", PATH, by_id=False)
    assert [r.doc_id for r in read_token_files(spark, f"{scratch}/orc").orderBy("start").collect()] == order
