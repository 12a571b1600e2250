"""Encoding, packing, token files and token counts against the tokenizer libraries."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from newsdesk.llm import merge_dropout, packing, token_counts, token_files
from newsdesk.llm.queries import document_token_counts
from newsdesk.llm.wavelet import WaveletMatrix
from newsdesk.llm.word_cache import Encoder, WordCache
from odd_texts import ODD_TEXTS, PUNCTUATED_TEXTS


def direct_ids(path, text):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_equals_the_tokenizer(tokenizers_dir, texts, name):
    path = os.path.join(tokenizers_dir, name)
    encoder, tokenizer = Encoder(path), Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    given = texts + ODD_TEXTS + PUNCTUATED_TEXTS
    found = [ids[a:b].tolist() for ids, bounds in encoder.encode(pa.array(given), 77) for a, b in zip(bounds, bounds[1:])]
    assert len(found) == len(given)
    for text, ids in zip(given, found):
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 77]


def test_word_cache_forgets_only_old_words():
    asked = []
    cache = WordCache(lambda key: asked.append(key) or key * 2, limit=2)
    assert [cache[k] for k in (1, 2, 3, 2, 4, 5, 1)] == [2, 4, 6, 4, 8, 10, 2]
    assert asked == [1, 2, 3, 4, 5, 1]
    assert cache.look_up([5, 9, 1, 8], lambda keys: asked.extend(keys) or [key * 2 for key in keys]) == [10, 18, 2, 16]
    assert asked[6:] == [9, 8]


def test_packing_cuts_the_line_without_gaps(odd_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    pieces = packing.pack(odd_docs.repartition(3), path, sequence_length=64).collect()
    assert sum(p.length for p in pieces) == sum(len(direct_ids(path, r.text)) + 1 for r in odd_docs.collect())
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    at = 0
    for sequence, offset, length in places:
        assert (sequence, offset) == divmod(at, 64) and 0 < length <= 64 - offset
        at += length
    own = sorted((p for p in pieces if p.doc_id == 7), key=lambda p: p.start)
    assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
    assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*direct_ids(path, ODD_TEXTS[7]), 2]


def test_packing_an_empty_table(no_docs, tokenizers_dir):
    assert packing.pack(no_docs, os.path.join(tokenizers_dir, "word_bpe_49k.json")).count() == 0


def test_token_files_keep_order_and_ids(spark, odd_docs, no_docs, tokenizers_dir, scratch_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    token_files.write_token_files(odd_docs, f"file://{scratch_dir}/new", path, shard_tokens=500)
    rows = sorted(token_files.read_documents(spark, f"file://{scratch_dir}/new").collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i)) and len(ids) == odd_docs.count()
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) // 4 for r in rows[:-1])]).tolist()
    for row in rows:
        if row.doc_id is not None:
            assert np.frombuffer(row.ids, "<u4").tolist() == [*direct_ids(path, ODD_TEXTS[row.doc_id]), 0]


def test_s3_folders_are_named_as_arrow_does():
    assert [token_files.arrow_address(f) for f in ("s3a://bucket/x", "s3://bucket/x", "file:///s3a://x")] == ["s3://bucket/x", "s3://bucket/x", "file:///s3a://x"]


def test_token_files_of_an_empty_table(spark, no_docs, tokenizers_dir, scratch_dir):
    token_files.write_token_files(no_docs, f"file://{scratch_dir}/none", os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    assert token_files.read_documents(spark, f"file://{scratch_dir}/none").count() == 0


@pytest.mark.parametrize("size,top", [(0, 5), (1, 1), (511, 2), (512, 9), (5_000, 50_257), (3_000, 100_000)])
def test_wavelet_matrix_answers_like_the_array(size, top):
    ids = np.random.default_rng(size).integers(0, top, size).astype(np.uint32)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids, names=np.arange(3)).to_bytes())
    assert matrix.decode().tolist() == ids.tolist() and matrix.extra["names"].tolist() == [0, 1, 2]
    for place in range(0, size, max(1, size // 50)):
        token = int(ids[place])
        found = np.flatnonzero(ids == token)
        assert matrix.access(place) == token
        assert matrix.rank(token, place) == (found < place).sum() and matrix.rank(token) == len(found)
        assert [matrix.select(token, k) for k in range(min(3, len(found)))] == found[:3].tolist()
    assert matrix.rank(top + 200_000) == 0


def test_merges_without_dropout_equal_sentencepiece(texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    library, own = SentencePieceProcessor(model_file=path), merge_dropout.MergeEncoder(path, dropout=0)
    for text in filter(None, texts[:300] + ODD_TEXTS):
        if merge_dropout.SPACE not in text:
            assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text)


def test_merge_dropout_varies_and_decodes(spark, odd_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    plain = merge_dropout.MergeEncoder(path, dropout=0)
    runs = [merge_dropout.MergeEncoder(path, dropout=0.2, seed=seed) for seed in (1, 1, 2)]
    text = "Segmentations of ordinary sentences should differ between seeds."
    first, again, other = (run.encode(text) for run in runs)
    assert first == again and first != other and len({first, other, plain.encode(text)}) == 3
    rows = merge_dropout.encode_documents(odd_docs, path).collect()
    assert len(rows) == odd_docs.count() and all(r.lossless for r in rows)
    assert {r.n_pieces for r in rows if r.doc_id in (0, 1)} == {0}


def test_every_occurrence_of_a_word_has_its_own_dropout(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    encoder, word = merge_dropout.MergeEncoder(path), " between"
    plain, _ = encoder._words[word]
    dropped = np.random.default_rng(3).random((4_000, 40)) < merge_dropout.DROPOUT
    expected = np.mean([encoder._merge(word, iter(np.flatnonzero(row).tolist()))[0] == plain for row in dropped])
    newline = encoder._words["\n"][0]
    documents = [encoder.encode("\n".join(["", *[word] * 200, ""]), document) for document in range(20)]
    found = [part for ids in documents for part in ids.split(newline)[1:-1]]
    assert len(found) == 4_000 and len(set(documents)) == 20
    assert len(set(found[:200])) > 3 and len(set(found)) > 5
    assert abs(found.count(plain) / len(found) - expected) < 0.04


def test_short_and_long_words_merge_alike(texts, tokenizers_dir):
    encoder = merge_dropout.MergeEncoder(os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    for text in filter(None, texts[:50] + ODD_TEXTS):
        for skips in ((), (0,), (1, 2, 6), (0, 3, 9, 10)):
            assert encoder._merge_short((text[:60], *skips)) == encoder._merge(text[:60], iter(skips))


def test_words_merged_side_by_side_match_single_ones(texts, tokenizers_dir):
    encoder = merge_dropout.MergeEncoder(os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    words = sorted({f" {word}"[:40] for text in filter(None, texts + ODD_TEXTS) for word in text.split()})[::5]
    cases = [(word, *skips) for word in words for skips in ((), (0,), (1, 2, 6), (0, 3, 9, 10))]
    assert len(cases) > 5_000 and encoder._merge_many(cases) == list(map(encoder._merge_short, cases))


def test_token_counts_equal_a_unigram_tokenizer(spark, odd_docs, texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    scores = token_counts.learn_scores(spark.createDataFrame([(text,) for text in texts], "text string"), path)
    pieces = token_counts.vocabulary(path, scores)
    worst = min(score for _, score in pieces)
    library = Tokenizer(models.Unigram([("<unk>", worst), *pieces], unk_id=0, byte_fallback=False))
    counter = token_counts.Counter(pieces)
    for text in filter(None, texts[:300] + ODD_TEXTS):
        tokens = library.encode(" ".join(["", text]).replace(" ", token_counts.SPACE), add_special_tokens=False)
        expected = sum(len(token.encode()) if i == 0 else 1 for i, token in zip(tokens.ids, tokens.tokens))
        assert counter.count(text) == expected
    counts = odd_docs.select("doc_id", token_counts.token_count(F.col("text"), path, scores).alias("n")).collect()
    assert {r.n for r in counts if r.doc_id in (0, 1)} == {0} and len(counts) == odd_docs.count()


def test_token_counts_are_near_those_of_the_shipped_tokenizer(spark, sf001, tokenizers_dir):
    library = SentencePieceProcessor(model_file=os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    counted = sum(r.n_tokens for r in document_token_counts(spark, sf001).collect())
    shipped = sum(len(library.encode(r.text or "")) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect())
    assert abs(counted / shipped - 1) < 0.05, counted / shipped


def test_token_count_ties_prefer_the_longest_last_piece():
    # Both "ab|c" and "a|bc" score -3, and so does "abc" as one piece when listed.
    pieces = [("a", -1.0), ("b", -1.0), ("c", -1.0), ("ab", -2.0), ("bc", -2.0)]
    library = Tokenizer(models.Unigram([("<unk>", -9.0), *pieces], unk_id=0, byte_fallback=False))
    assert token_counts.Counter(pieces)._count_word("abc") == len(library.encode("abc").ids)
    assert token_counts.Counter([*pieces, ("abc", -3.0)])._count_word("abc") == 1


def test_checksums_match_zlib(spark):
    assert spark.range(1).select(F.crc32(F.lit(b"abcd"))).first()[0] == zlib.crc32(b"abcd")
