"""Token ids of a corpus in compressed files, in document order.

A folder of token files holds two tables:

* ``codebook``: id and the length of its Huffman code, made from the counts of
  all ids of the corpus; the canonical code follows from the lengths.
* ``blocks``: runs of consecutive documents, each with its documents' ids and
  token counts, the coded bits, bit offsets of every 128th token to start
  decoding from, and the number of tokens before it in its part.

Parts and blocks are in ascending order of doc_id.  Every block can be read
without another one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollstream.llm.huffman import Codebook, code_lengths
from rollstream.llm.pieces import ChunkEncoder
from rollstream.llm.tables import documents, tokenizer_file
from rollstream.workspace import scratch_dir

BLOCK_TOKENS = 1 << 18
END_ID = 0
BLOCKS = (
    "part int, first bigint, doc_ids array<bigint>, n_tokens array<bigint>, checkpoints array<bigint>, bits binary"
)


def _byte_names() -> dict[int, str]:
    """The visible character that byte-level tokenizer files write for each byte.

    Printable Latin-1 characters stand for themselves, the rest follow from U+0100.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


_encoders: dict[int, ChunkEncoder] = {}


def library_encoder(content: bytes) -> ChunkEncoder:
    """Whole-text encoder that gets the ids of each distinct piece from the tokenizers library."""
    key = hash(content)
    if key not in _encoders:
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(content.decode())
        model, names = library.model, _byte_names()
        stored = [i.to_bytes(4, "little") for i in range(library.get_vocab_size())]

        def encode_pieces(pieces: list[str]) -> list[bytes]:
            # Of printable ASCII only the space has another name.
            visible = (
                p.replace(" ", names[0x20]) if p.isascii() and p.isprintable() else p.encode().decode("latin-1").translate(names)
                for p in pieces
            )
            return [b"".join([stored[t.id] for t in model.tokenize(v)]) for v in visible]

        _encoders.clear()
        _encoders[key] = ChunkEncoder(encode_pieces, most=500_000)
    return _encoders[key]


#: Texts encoded at once: the more, the fewer chunks are looked up again.
TEXTS_AT_ONCE = 4000
TOKENS = "doc_id bigint, small boolean, ids binary, counts binary"


def _tokenized(docs: DataFrame, tokenizer: bytes, end_id: int) -> DataFrame:
    """Ids of every text, and for each part a row that only has the ``counts`` of all ids in it."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], dtype="<u4")
    names = ["doc_id", "small", "ids", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(shared.value)
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                ids = [np.concatenate([i, end]) for i in encoder.encode([t or "" for t in some.column("text").to_pylist()])]
                counts = np.bincount(np.concatenate(ids), minlength=len(total))
                counts[: len(total)] += total
                total = counts
                # Two bytes an id where they suffice.
                small = [bool(i.max() < 1 << 16) for i in ids]
                data = pa.array([i.astype("<u2" if s else "<u4").tobytes() for i, s in zip(ids, small)], pa.binary())
                columns = [some.column("doc_id"), pa.array(small), data, pa.nulls(len(ids), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names)
        last = [pa.nulls(1, pa.int64()), pa.nulls(1, pa.bool_()), pa.nulls(1, pa.binary()), pa.array([total.tobytes()], pa.binary())]
        yield pa.RecordBatch.from_arrays(last, names)

    rows = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    return rows.mapInArrow(run, TOKENS)


def _ids(data: bytes, small: bool) -> np.ndarray:
    return np.frombuffer(data, dtype="<u2" if small else "<u4").astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for counts in batch["counts"]:
            n = np.frombuffer(counts, dtype=np.int64)
            used = np.flatnonzero(n)
            yield pd.DataFrame({"id": used, "n": n[used]})


def write_token_files(docs: DataFrame, path: str, tokenizer: bytes, end_id: int = END_ID) -> None:
    """Encode whole texts and write the folder ``path``, which must not exist.

    ``tokenizer`` is the content of a byte-level tokenizer's JSON file.  Every
    document ends with ``end_id``, so null and empty texts have one token.
    Special tokens are neither added nor recognised in texts.  Documents with
    equal or null ids are all written; nulls come first.
    """
    spark = docs.sparkSession
    kept = f"{scratch_dir(spark, 'token-ids')}/table"
    _tokenized(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(kept)
    stored = spark.read.schema(TOKENS).parquet(kept)
    tokens = stored.filter("counts is null").select("doc_id", "small", "ids")
    # One row per id of the vocabulary at most.
    counts = stored.filter("counts is not null").select("counts").mapInPandas(_count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, dtype=np.int64)
    table[counts["id"].astype(int)] = counts["n"]
    lengths = code_lengths(table)
    used = np.flatnonzero(lengths)
    book = pd.DataFrame({"id": used, "bits": lengths[used].astype(int)})
    spark.createDataFrame(book, "id bigint, bits int").coalesce(1).write.parquet(f"{path}/codebook")

    # Sorted as ids, so that finding the ranges only reads doc_id and each document is coded once.
    size = F.octet_length("ids") / F.when(F.col("small"), 2).otherwise(4)
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", size, "ids")
    blocks = ordered.mapInArrow(_packer(spark.sparkContext.broadcast(lengths)), BLOCKS)
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")


def _packer(lengths: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Codes the documents of a part and joins them to blocks; each starts at a whole byte and a checkpoint."""
    longs = pa.list_(pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebook = Codebook(lengths.value)
        part, first = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            sizes = np.array([len(i) for i in held])
            bits, marks = zip(*codebook.encode(np.concatenate(held), sizes))
            starts = np.cumsum([0, *(8 * len(b) for b in bits)])
            marks = np.concatenate([m + s for m, s in zip(marks, starts)])
            columns = {
                "part": pa.array([part], pa.int32()), "first": pa.array([first], pa.int64()),
                "doc_ids": pa.array([doc_ids], longs), "n_tokens": pa.array([sizes], longs),
                "checkpoints": pa.array([marks], longs), "bits": pa.array([b"".join(bits)], pa.binary()),
            }
            return pa.RecordBatch.from_pydict(columns)

        size = 0
        for batch in batches:
            for doc_id, small, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "small", "ids"))):
                doc_ids.append(doc_id)
                held.append(_ids(ids, small))
                size += len(held[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    doc_ids, held, first, size = [], [], first + size, 0
        if held:
            yield block()

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (tokens of all documents before), n_tokens and ids, as stored in ``path``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 1, dtype=np.uint8)
    lengths[book["id"]] = book["bits"]
    shared = spark.sparkContext.broadcast(lengths)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codebook = Codebook(shared.value)
        for batch in batches:
            for row in batch.itertuples():
                n = np.asarray(row.n_tokens, dtype=np.int64)
                ids = codebook.decode(row.bits, np.asarray(row.checkpoints), n)
                ends = np.cumsum(n)
                texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends - n, ends)]
                doc_ids = pd.array([None if pd.isna(i) else int(i) for i in row.doc_ids], dtype="Int64")
                yield pd.DataFrame({"doc_id": doc_ids, "start": row.start + ends - n, "n_tokens": n, "ids": texts})

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("n"))
    # One row per part.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before"))
    placed = blocks.join(starts, "part").withColumn("start", F.col("first") + F.col("__before"))
    return placed.select("start", "doc_ids", "n_tokens", "checkpoints", "bits").mapInPandas(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def stored_tokens(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all stored documents to token files in the checkpoint folder and read them back.

    Returns doc_id, start, n_tokens and ids_crc32, the checksum of the ids.
    """
    with open(tokenizer_file("byte_bpe_50k.json", tokenizers), "rb") as f:
        tokenizer = f.read()
    path = f"{scratch_dir(spark, 'token-files')}/corpus"
    write_token_files(documents(spark, base_dir), path, tokenizer)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
