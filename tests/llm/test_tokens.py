"""Token ids against the public tokenizer libraries, and token files read back."""

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from fieldwork.llm import bpe, token_files
from fieldwork.session import run_folder

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")


def odd_texts():
    """Texts made up for the test, among them very long, mixed and badly spaced ones."""
    draw = random.Random(2)
    signs = "aeiost  \n\t'ÀéßжщΩ中文字,.!?0123456789  ́👍🏽‍"
    texts = ["".join(draw.choices(signs, k=draw.randrange(200))) for _ in range(150)]
    return texts + [None, "", " ", "\n\n", "I'll we've IT'S", "<|endoftext|>", "a" * 3000, "word " * 40_000, "  x   y  \n"]


def split_pattern():
    """The split pattern as the vocabulary's own description states it."""
    with open(os.path.join(FOLDER, "README.md"), encoding="utf-8") as f:
        return re.search(r'PATTERN = r"""(.+?)"""', f.read())[1]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        library = tiktoken.Encoding("local", pat_str=split_pattern(), mergeable_ranks=bpe.parse_ranks(f.read()), special_tokens={})
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = bpe.decode_ids(bpe.encode_texts(docs, path, keep=["doc_id"]), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded).decode() == text


def test_token_files_give_back_every_document(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = odd_texts()
    docs = spark.createDataFrame([(7 * i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    folder = run_folder(spark, "test_token_files")
    token_files.write_token_files(docs, folder, path, 2, vocabulary=50_257)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.doc_id)
    start = 0
    for r, text in zip(rows, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_can_be_read_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1003 // 8) * bits
    for start, stop in [(0, 1003), (0, 0), (5, 6), (17, 801), (1002, 1003)]:
        assert token_files.unpack(packed, bits, start, stop).tolist() == ids[start:stop].tolist()


def test_ids_beyond_the_vocabulary_are_refused():
    assert len(token_files.pack(np.array([7, 0], np.uint32), 3)) == 3
    assert len(token_files.pack(np.array([], np.uint32), 3)) == 0
    with pytest.raises(ValueError, match="token id 8"):
        token_files.pack(np.array([7, 8], np.uint32), 3)
