"""Token ids on disk: fixed-width bit packing in blocks that can be read one by one.

A folder of token files is a Parquet table with one row for each block of whole documents.
Blocks follow one another in document order, by ``part`` and then ``block``. ``payload``
holds the block's ids, each in as few bits as the vocabulary needs, eight ids to a group of
that many bytes, lowest bits first. So id number i lies in group i // 8, and numpy unpacks
any range of groups without reading the rest. ``first`` is the number of ids before the
block in its part, and ``doc_ids`` with ``counts`` gives the documents' bounds inside it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fieldwork.llm.bpe import binary_rows
from fieldwork.llm.pieces import PieceIds
from fieldwork.llm.spans import text_slices

FILE_SCHEMA = "part int, block int, first long, bits int, doc_ids array<bigint>, counts array<bigint>, payload binary"


def bits_for(vocabulary: int) -> int:
    """The least number of bits that tells ``vocabulary`` ids apart."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """The ids in ``bits`` bits each, as bytes; the last group of eight is filled with zeros.

    An id that needs more bits is an error, as it would change the ids next to it.
    """
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"token id {ids.max()} does not fit into {bits} bits; the vocabulary is larger than stated")
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(groups), bits), np.uint8)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = groups[:, k] << np.uint64(shift)
        for b in range(-(-(shift + bits) // 8)):
            out[:, byte + b] |= (value >> np.uint64(8 * b)).astype(np.uint8)
    return out.reshape(-1)


def unpack(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids ``start`` to ``stop`` of a packed block; only the groups that hold them are touched."""
    first = start // 8
    raw = np.frombuffer(payload, np.uint8)[first * bits : -(-stop // 8) * bits].reshape(-1, bits)
    groups = np.zeros((len(raw), 8), np.uint64)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        for b in range(-(-(shift + bits) // 8)):
            groups[:, k] |= raw[:, byte + b].astype(np.uint64) << np.uint64(8 * b)
        groups[:, k] >>= np.uint64(shift)
    groups &= np.uint64((1 << bits) - 1)
    return groups.reshape(-1)[start - 8 * first : stop - 8 * first].astype(np.uint32)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """One encoder for each Python worker, so its tasks share the pieces met so far."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))

    in_pieces = PieceIds(encode)

    def encode_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Strings of special tokens are found before a text is split, so such texts are encoded whole.
        whole = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts) if any(s in t for s in special)}
        ids, bounds = in_pieces(["" if i in whole else t for i, t in enumerate(texts)] if whole else texts)
        if whole:
            parts = [np.array(whole[i], np.uint32) if i in whole else ids[bounds[i] : bounds[i + 1]] for i in range(len(texts))]
            ids, bounds = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return ids, bounds

    return encode_texts


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, vocabulary: int, text: str = "text", doc_id: str = "doc_id") -> None:
    """Encode every whole text, append ``end_id``, and write the ids to a new folder in document order.

    ``tokenizer_file`` is a byte-level BPE definition of the tokenizers library, read on the
    driver and sent to the tasks. Documents are ordered by id; a null id comes first, and
    rows that repeat an id stand side by side, ordered by a hash of the text. Null and empty
    texts hold the end id alone. The string of a special token becomes that token's id. Other columns of ``docs`` are ignored.
    """
    definition = Path(tokenizer_file).read_text()
    bits = bits_for(vocabulary)
    rows = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].cast("string").alias("text"))
    # The text's hash lets one often repeated id spread over several tasks.
    order = ("id", F.xxhash64("text"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches):
        encode = _encoder(definition)
        part, block, first = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for start, stop, texts in text_slices(batch.column(1)):
                ids, bounds = encode(texts)
                ids = np.insert(ids, bounds[1:], end_id)
                counts = np.diff(bounds) + 1
                row = [[part], [block], [first], [bits], [batch.column(0).slice(start, stop - start).to_pylist()], [counts.tolist()], [pack(ids, bits).tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names=names)
                block, first = block + 1, first + len(ids)

    names = [c.split()[0] for c in FILE_SCHEMA.split(", ")]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    ordered.mapInArrow(run, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document in the files: doc_id, start, ids.

    ``start`` is the number of ids of all documents before it; ``ids`` are the document's
    token ids with the end id, as little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row for each part: a running total over them is small however many ids they hold.
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    blocks = files.join(F.broadcast(before), "part").select((F.col("before") + F.col("first")).alias("first"), "bits", "doc_ids", "counts", "payload")

    def run(batches):
        for batch in batches:
            for block in range(batch.num_rows):
                first, bits, doc_ids, counts, payload = (c[block].as_py() for c in batch.columns)
                bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
                ids = unpack(payload, bits, 0, int(bounds[-1]))
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(first + bounds[:-1]), binary_rows(ids.astype("<u4"), bounds)], names=["doc_id", "start", "ids"])

    return blocks.mapInArrow(run, "doc_id long, start long, ids binary")
