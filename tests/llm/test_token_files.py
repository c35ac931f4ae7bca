import zlib

import numpy as np
import pytest
from corpus import documents, texts
from tokenizers import Tokenizer

from holdfast.llm.huffman import Codebook, code_lengths
from holdfast.llm.steps import Steps
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.llm.vocabularies import text_vocabulary, tokenizer_file


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_give_back_every_document(spark, name):
    folder = f"{Steps(spark, 'test-files').root}/files"
    write_token_files(documents(spark), folder, tokenizer_file(name), block_tokens=5_000)
    found = {row.doc_id: row for row in read_token_files(spark, folder).collect()}
    model, start = Tokenizer.from_file(tokenizer_file(name)), 0
    for doc_id, text in enumerate(texts()):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        row = found.pop(doc_id)
        assert bytes(row.ids) == ids
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert not found


def test_empty_table_and_null_ids(spark):
    docs = documents(spark)
    root = Steps(spark, "test-files").root
    write_token_files(docs.limit(0), f"{root}/empty", tokenizer_file("word_bpe_49k.json"))
    assert read_token_files(spark, f"{root}/empty").collect() == []
    rows = spark.createDataFrame([(3, "a b"), (None, "c"), (3, "a b"), (1, None)], "doc_id long, text string")
    write_token_files(rows, f"{root}/odd", tokenizer_file("word_bpe_49k.json"))
    found = sorted((row.start, row.doc_id, row.n_tokens) for row in read_token_files(spark, f"{root}/odd").collect())
    assert found == [(0, None, 2), (2, 1, 1), (3, 3, 3), (6, 3, 3)]


def test_words_encode_as_in_the_whole_text():
    vocabulary = text_vocabulary(tokenizer_file("word_bpe_49k.json"))
    assert vocabulary.by_word
    odd = ["́a ́b", "AİB ΣΣ Å", "a\x1cb\x85c\xa0d", "<|endoftext|>x <|ENDOFTEXT|>", "it's 'S 'T n't", "가 ᆨx"]
    for text in odd:
        whole = vocabulary.model.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(vocabulary.encode([text.encode()])[0], "<u4").tolist() == whole


def test_codes_are_optimal_within_their_limit():
    assert code_lengths(np.array([1, 0, 1, 2, 4])).tolist() == [3, 0, 3, 2, 1]
    lengths = code_lengths(np.array([1, 1, 2, 4, 8, 16, 32, 64, 128]), limit=5)
    assert lengths.max() == 5 and (0.5**lengths.astype(float)).sum() == 1
    ids = np.array([4, 4, 0, 2, 3] * 100)
    book = Codebook(code_lengths(np.bincount(ids)))
    payload, runs = book.encode(ids)
    bits = np.frombuffer(runs, "<u2").astype(int)
    counts = np.array([128, 128, 128, 116])
    assert book.decode(payload, np.cumsum(bits) - bits, counts).tolist() == ids.tolist()
