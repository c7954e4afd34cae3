import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from boardtrend.llm.token_files import WordEncoder, find_token, read_documents, write_token_files
from boardtrend.llm.wavelet import WaveletMatrix

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SPECIAL = ["one<|endoftext|> two", "a  b\tc\n\n d", " ́e ́", "ΟΔΟΣ ΣΑΣ", "don't  DON'T 12 345 a.'s b,'s'T ends.Start(x)y &lt;=\u0338 x\u0338=\u0338 v|<|endoftext|>|w <|ENDOFTEXT|>", "x" * 3000 + " " * 3000]  # made up


@pytest.mark.parametrize("length", [0, 1, 7, 8, 2048, 5000, 40_001])
def test_matrix_reads_counts_and_finds(length):
    ids = np.random.default_rng(length).zipf(1.3, length).clip(max=65_535).astype(np.uint16)
    matrix = WaveletMatrix.from_bytes(length, *WaveletMatrix.build(ids).to_bytes())
    assert (matrix.ids() == ids).all()
    for place in range(0, length, 501):
        assert matrix[place] == ids[place]
    low, high = length // 3, length - length // 5
    for token in (1, 2, 40, 65_535):
        assert matrix.count(token) == (ids == token).sum()
        assert matrix.places(token, low, high) == (low + np.flatnonzero(ids[low:high] == token)).tolist()


def plain(docs):
    """Ids of (doc_id, text) pairs, text by text."""
    tokenizer = Tokenizer.from_file(TOKENIZER)
    start, rows = 0, []
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0], d[1] is not None, (d[1] or "").encode())):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        rows.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    return rows


def test_files_hold_every_document(spark, documents, odd_docs, tmp_path):
    special = spark.createDataFrame(list(enumerate(SPECIAL)), "doc_id long, text string")
    for name, docs in (("all", documents), ("odd", odd_docs), ("special", special)):
        path = str(tmp_path / name)
        write_token_files(docs, path, TOKENIZER, shard_tokens=20_000)
        found = [tuple(row) for row in read_documents(spark, path).orderBy("start").collect()]
        assert found == plain(docs.select("doc_id", "text").collect())


def test_words_get_the_tokenizers_ids_whatever_stands_before_them():
    texts = [f"{before}{word}{behind}" for before in ["", *" \t\n\v\f\r\x1c\x85\u00a0", "  ", "<|x "] for word in ("abcabcabcz", "Abc", "aé", "s") for behind in ("", "\n")]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = [[*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts]
    encoder = WordEncoder(TOKENIZER)
    for _ in range(2):  # words met before give the same ids
        ids, counts = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_tokens_are_found_in_the_files(spark, documents, tmp_path):
    path = str(tmp_path / "files")
    write_token_files(documents, path, TOKENIZER, shard_tokens=50_000)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    token = tokenizer.encode("the", add_special_tokens=False).ids[0]
    expected = {(doc_id, place) for doc_id, text in documents.select("doc_id", "text").collect()
                for place, found in enumerate(tokenizer.encode(text or "", add_special_tokens=False).ids) if found == token}
    assert {tuple(row) for row in find_token(spark, path, token).collect()} == expected and expected


def test_empty_table(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path / "none"), TOKENIZER)
    assert read_documents(spark, str(tmp_path / "none")).count() == 0
