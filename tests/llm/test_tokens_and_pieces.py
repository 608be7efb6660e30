"""Token ids and packing: against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import gap_packing, pieces, token_files
from ledgerlens.llm.simple8b import pack, unpack
from ledgerlens.llm.tokens import WordTokenizer

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(BPE)
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "a\n b", "a \nb", "don't it's", "x <|endoftext|> y", "一二 三 ４５", "\x1c \x1d a",
       "naïve, ok... a_b", "x 's 'll", "a" * 60, "x" + " " * 30 + "y", "<s> hi </s>", "ﬁ ①", "tab\tx"]


def odd_texts(n: int) -> list[str]:
    rng = random.Random(5)
    signs = [*"abhet é.,!' \n\t1中_'s①", "the", "ing"]
    return ODD + ["".join(rng.choices(signs, k=rng.randint(1, 14))) for _ in range(n)]


def library_ids(text: str) -> bytes:
    return np.array(LIBRARY.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def documents(spark, texts, extra=False):
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.selectExpr("*", "'x' as part", "1 as start", "2 as length", "3 as pack") if extra else df


def test_word_cache_gives_the_tokenizers_ids():
    tokenizer = WordTokenizer(BPE, max_words=500)
    for text in odd_texts(3000):
        assert tokenizer.encode(text) == library_ids(text), text


@pytest.mark.parametrize("ids", [[], [0], [5] * 200, [1 << 63, 3, (1 << 60) - 1, 1 << 60, 0], list(range(50_000, 51_000)),
                                 [2 ** k for k in range(60)] * 3])
def test_packed_ids_round_trip(ids):
    ids = np.array(ids, np.uint64)
    assert unpack(*pack(ids)).tolist() == ids.tolist()


def test_token_files_hold_every_document_in_order(spark, scratch):
    texts = [*odd_texts(200), None, "long text " * 5000, "twice", "twice"]
    docs = documents(spark, texts, extra=True).repartition(5)
    token_files.write_token_files(docs, f"{scratch}/ids", BPE, block_ids=50)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/ids").collect()}
    start = 0
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library_ids(text or "") + bytes(4)
        assert tuple(got[i * 3])[1:] == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_token_files_of_an_empty_table(spark, scratch):
    token_files.write_token_files(documents(spark, []), f"{scratch}/none", BPE)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_packed_pieces_fill_sequences_without_gaps(spark):
    texts = [*odd_texts(300), None, None, "many words in one text " * 40]
    docs = documents(spark, texts, extra=True)
    cut = gap_packing.token_pieces(docs, BPE, length=32)
    rows = gap_packing.pack_pieces(cut, docs.count(), length=32, pack_size=100).collect()
    whole = {i * 3: library_ids(t or "") + np.array([2], "<u4").tobytes() for i, t in enumerate(texts)}
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(whole[r.doc_id][4 * r.start: 4 * (r.start + r.length)])
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc_id, ids in whole.items():
        own = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert sum(r.length for r in own) == len(ids) // 4 and all(r.length == 32 for r in own[1:])
        assert len(own) == -(-len(ids) // 4 // 32)
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 32
    assert len(by_sequence) <= 1.05 * sum(r.length for r in rows) / 32 + 4


def test_packing_keeps_large_ids_beside_a_missing_one(spark):
    ids = [2**60 + 1, None, 2**53 + 1]
    docs = spark.createDataFrame([(i, "some words " * 3000) for i in ids], "doc_id long, text string")
    assert 9 < gap_packing.count_pieces(docs, 1024) < 100
    rows = gap_packing.pack_pieces(gap_packing.token_pieces(docs, BPE), 1).collect()
    assert {r.doc_id for r in rows} == set(ids)


def test_places_chosen_have_the_least_sum_of_squares():
    """Each placement is compared with all others that were possible at that moment."""
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 21, 300)
    sequence, offset = gap_packing.place_by_squares(lengths, 20)
    gaps: dict[int, int] = {}
    squares = lambda g: sum(c * c for c in np.bincount([x for x in g.values() if x], minlength=1).tolist())
    for i in np.argsort(-lengths, kind="stable"):
        size, place = int(lengths[i]), int(sequence[i])
        options = {k: squares(gaps | {k: g - size}) for k, g in gaps.items() if g >= size}
        assert offset[i] == 20 - gaps.get(place, 20)
        assert options[place] == min(options.values()) if options else place not in gaps
        gaps[place] = gaps.get(place, 20) - size


def test_pieces_equal_the_librarys_and_decode_exactly(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(9)
    indented = ["".join(" " * rng.randrange(70) + rng.choice(["x", "return", "中", "{", "\n", "\t", ""]) for _ in range(3)) for _ in range(500)]
    texts = [*odd_texts(2000), *indented, None]
    docs = documents(spark, texts).selectExpr("*", "'old' as piece_ids")
    rows = pieces.decode_pieces(pieces.encode_pieces(docs, MODEL), MODEL).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id // 3] or ""
        assert row.piece_ids == library.encode(text), text
        assert row.text == text
