import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from boardtrend.llm.packing import pack


def test_every_token_is_packed_once(documents, odd_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for docs in (documents, odd_docs):
        rows = docs.select("doc_id", "text").dropDuplicates(["doc_id"]).collect()
        ids = {row["doc_id"]: np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1], "<u4") for row in rows}
        pieces, sequences = defaultdict(list), defaultdict(list)
        for row in pack(docs.dropDuplicates(["doc_id"])).collect():
            own = ids[row["doc_id"]]
            assert row["ids_crc32"] == zlib.crc32(own[row["start"] : row["start"] + row["length"]].tobytes())
            assert row["doc_tokens"] == len(own)
            pieces[row["doc_id"]].append((row["start"], row["length"]))
            sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        assert pieces.keys() == ids.keys()
        for spans, total in [(sorted(pieces[d]), len(ids[d])) for d in ids] + [(sorted(s), None) for s in sequences.values()]:
            end = 0
            for start, length in spans:
                assert start == end
                end += length
            assert end == total if total else end <= 2048
        sizes = [sum(length for _, length in s) for s in sequences.values()]
        assert sum(size & (size - 1) != 0 for size in sizes) <= 8  # one sequence for each input split may need padding


def test_spaces_are_tokenised_like_the_whole_text(spark):
    texts = ["a  b", "a   b", " a", "a ", "a \n b", "x\n\n y", "a   b", "it's 12 o'clock <|endoftext|> now", "  ", "a\t b 3.5%", "a \u00a0 \u00a0 b", "a\n \n b", "a  <|endoftext|>\n <|endoftext|>b", "a\u3000 \u2003b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = {row["doc_id"]: row["ids_crc32"] for row in pack(docs.repartition(10)).where("length = doc_tokens").collect()}
    assert len(whole) == len(texts)
    for i, text in enumerate(texts):
        assert whole[i] == zlib.crc32(np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4").tobytes())


def test_no_documents(no_docs):
    assert pack(no_docs).count() == 0


def test_long_white_space(spark):
    texts = [" " * 1_000_000 + "a", "\n" * 1_000_000, "b <|endoftext|>" + " \t" * 300_000 + "b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = {row["doc_id"]: row["doc_tokens"] for row in pack(docs).collect()}
    assert packed == {i: len(tokenizer.encode(text, add_special_tokens=False).ids) + 1 for i, text in enumerate(texts)}
