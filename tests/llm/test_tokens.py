"""Tokens, packing and token files against direct encoding."""

import io
import os
import weakref
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm import tokens
from eventlens.llm.packing import pack_documents, plan_bins
from eventlens.llm.token_files import (TokenFileReader, TokenFileWriter, read_token_files,
                                       write_token_files)
from eventlens.llm.tokens import encoder, tokenizer_file
from eventlens.session import fresh_dir

TEXTS = ["", None, "One two  three\n four", "same text", "same text", " lead", "trail ", "\n \n ", "é́ Σ ΑΣ ",
         "a <|endoftext|> b", "word " * 700, "x" * 5000, "  \x1c y", "It's we'll 12 345",
         "THE'S, x<|endoftext|> dogs'. A|> B%%% <|ENDOFTEXT|>, <|endoftext|>.\none\ntwo.\nTHREE"]


def direct(name, text, end):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids + [end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_units_encode_like_whole_texts(name):
    from tokenizers import Tokenizer
    tokenizer, units = Tokenizer.from_file(tokenizer_file(name)), encoder(tokenizer_file(name))

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=" \n\tabS,|<>'sσΣé́.1\x1c 　", max_size=25))
    def same(text):
        assert np.frombuffer(units.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    same()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_thousands_of_lines_without_spaces(name):
    text = "\n".join(f"Word{i}," for i in range(5000))
    assert np.frombuffer(encoder(tokenizer_file(name)).encode(text), "<u4").tolist() == direct(name, text, 0)[:-1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_of_a_text_are_encoded_together(name, monkeypatch):
    units, calls = tokens.TextEncoder(tokenizer_file(name)), []
    one_by_one = tokens._Units.encoded
    monkeypatch.setattr(tokens._Units, "encoded", lambda self, text: calls.append(text) or one_by_one(self, text))
    # Made-up words, some followed by signs.
    text = " ".join("new" + chr(97 + i % 26) * 2 + chr(97 + i // 26) + "." * (i % 3) for i in range(400))
    assert np.frombuffer(units.encode(text), "<u4").tolist() == direct(name, text, 0)[:-1]
    assert len(calls) < 10


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_with_accents_or_after_line_breaks_are_encoded_together(name, monkeypatch):
    units, calls = tokens.TextEncoder(tokenizer_file(name)), []
    one_by_one = tokens._Units.encoded
    monkeypatch.setattr(tokens._Units, "encoded", lambda self, text: calls.append(text) or one_by_one(self, text))
    # Made-up words, each third one at the start of a line.
    words = [("Né", "größ", "ŝa")[i % 3] + chr(97 + i % 26) * 2 + chr(97 + i // 26) + "." * (i % 2) for i in range(400)]
    text = "".join(("\n" if i % 3 == 0 else " ") + word for i, word in enumerate(words))
    assert np.frombuffer(units.encode(text), "<u4").tolist() == direct(name, text, 0)[:-1]
    assert len(calls) < 10


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_of_all_scripts_encode_like_whole_texts(name):
    from tokenizers import Tokenizer
    tokenizer, units = Tokenizer.from_file(tokenizer_file(name)), encoder(tokenizer_file(name))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text(st.characters(categories=["L"]), min_size=1, max_size=4) | st.text(max_size=4)
                    | st.text("aÀÉİıŉſßǅΩК.,'\n ", max_size=5), max_size=12))
    def same(words):
        for text in (" ".join(words), "\n".join(words)):
            assert np.frombuffer(units.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    same()


def test_remembers_a_bounded_number_of_words(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_UNITS", 50)
    units = tokens.TextEncoder(tokenizer_file("word_bpe_49k.json"))
    for start in range(0, 400, 40):
        text = " ".join(f"word{i % 170}." for i in range(start, start + 100))
        assert np.frombuffer(units.encode(text), "<u4").tolist() == direct("word_bpe_49k.json", text, 0)[:-1]
        assert len(units.later) <= 50 and len(units.first) <= 50


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 9), min_size=33, max_size=33))
def test_plan_holds_every_piece_once_without_gaps(counts):
    counts = np.array([0, *counts[1:]])
    places = []
    plan = plan_bins(counts, 32).tolist()
    for i, (n, first, repeats, first_bin, offset) in enumerate(plan):
        following = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == n else counts[n]
        places += [(first_bin + k % repeats, offset + k // repeats * n, n) for k in range(following - first)]
    assert len(places) == counts.sum()
    ends = {}
    for number, offset, n in sorted(places):
        assert ends.get(number, 0) == offset and offset + n <= 32
        ends[number] = offset + n
    total = int((counts * np.arange(33)).sum())
    assert len(ends) <= max(-(-total // 32) * 11 // 9 + 1, counts[17:].sum() + 1)


def test_packing(spark):
    rows = list(enumerate(TEXTS)) + [(3, "same text"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), sequence_tokens=64).collect()
    expected = []
    for doc, text in rows:
        ids = direct("byte_bpe_50k.json", text, 0)
        cuts = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        expected += [(doc, k, a, b - a, crc(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(expected, key=repr)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


def test_token_files(spark):
    rows = [(10 * i - 30, t) for i, t in enumerate(TEXTS)] + [(-30, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    folder = fresh_dir(spark, "tokens-test")
    write_token_files(docs, folder, tokenizer_file("word_bpe_49k.json"), end_token=1, files=3)
    got = sorted((r.start, r.doc_id, r.ids) for r in read_token_files(spark, folder).collect())
    start, expected = 0, []
    for doc, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = direct("word_bpe_49k.json", text, 1)
        expected.append((start, doc, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == expected


def test_token_files_hold_documents_without_an_id(spark):
    docs = spark.createDataFrame([(None, "no id"), (7, "seven"), (None, None), (2, "two")], "doc_id long, text string")
    folder = fresh_dir(spark, "tokens-test")
    write_token_files(docs, folder, tokenizer_file("word_bpe_49k.json"), end_token=1, files=2)
    found = read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in found] == [2, 7, None, None]
    assert sorted(len(r.ids) for r in found)[0] == 4 and found[0].start == 0


def test_reader_decompresses_one_document_and_finds_damage():
    out = io.BytesIO()
    writer = TokenFileWriter(out)
    for i in range(50):
        writer.add(i // 2, os.urandom(40))
    writer.close()
    reader = TokenFileReader(io.BytesIO(out.getvalue()))
    assert len(reader.find(7)) == 2 and reader.find(99) == [] and len(reader.read(3)) == 40
    damaged = bytearray(out.getvalue())
    damaged[30] ^= 1
    with pytest.raises(ValueError):
        TokenFileReader(io.BytesIO(bytes(damaged))).read(0)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).count() == 0
    folder = fresh_dir(spark, "tokens-test")
    write_token_files(docs, folder, tokenizer_file("word_bpe_49k.json"), end_token=1)
    assert read_token_files(spark, folder).count() == 0


def test_a_worker_forgets_words_once_it_does_other_work():
    from eventlens.llm.text_blocks import tidy
    one = encoder(tokenizer_file("byte_bpe_50k.json"))
    assert encoder(tokenizer_file("byte_bpe_50k.json")) is one
    gone = weakref.ref(one)
    del one
    assert list(tidy(lambda batches: (gone() is None for _ in batches))([1])) == [True]
