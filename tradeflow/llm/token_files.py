"""On-disk format for a tokenised corpus, with ids bit-packed to the minimum width for the vocabulary.

A corpus is a single stream of token ids, stored as a folder:

- `blocks/`: Parquet files, one per part of the stream. Each row is a block of complete documents: its
  `part`, its `offset` and `length` in tokens within the part, the bit-`packed` ids, and the documents'
  `doc_ids` and `doc_lengths`.
- `parts/`: the `part_start` and `part_length` of each `part` in the stream. Block offsets are relative
  to their part, so texts can be encoded and written in a single pass.
- `_format.json`: the `width` in bits and the `end_id`. Written last, it doubles as the commit marker.
"""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tradeflow.llm.batches import split_by_size, slice_text_batches
from tradeflow.llm.bit_packing import MAX_WIDTH, pack_bits, unpack_bits
from tradeflow.llm.corpus import doc_id, sanitised_text
from tradeflow.llm.tokenizing import shared_encoder
from tradeflow.sources.files import Location
from tradeflow.sources.workspace import broadcast_if_small

BLOCK_IDS = 1 << 15

_BLOCK_SCHEMA = "part int, offset long, length long, packed binary, doc_ids array<long>, doc_lengths array<long>"
_PART_SCHEMA = "part int, part_length long, part_start long"
_TEXT_BYTES_PER_BATCH = 4 << 20
# Small row groups allow pruning on `offset`; bit-packed data gains little from Parquet's encodings.
_FILE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": False,
    "compression": "none",
}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("give the tokenizer's folder, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
) -> "TokenCorpus":
    """Tokenise documents (`doc_id`, `text`) into a new folder in id order, appending `end_id` to each.

    `tokenizer_path` is a `tokenizers` JSON file and only needs to exist on the driver. As in that
    library, a special token that appears literally in a text is encoded as the special token.

    A null or empty text is encoded as just the end id, and a long text produces an oversized block.
    Null ids sort last. Rows with the same id are all written, in an order determined by their text.
    Empty input produces an empty corpus.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    width = max(
        *Tokenizer.from_str(definition).get_vocab().values(), end_id, 1
    ).bit_length()
    if end_id < 0 or width > MAX_WIDTH or block_ids < 1:
        raise ValueError(
            f"ids must fit in {MAX_WIDTH} unsigned bits, and block_ids must be positive"
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, offset = shared_encoder(definition), 0
        for batch in slice_text_batches(batches, _TEXT_BYTES_PER_BATCH):
            ids, bounds = encoder.encode(batch["text"])
            ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(
                len(bounds)
            )
            lengths = np.diff(bounds)
            blocks = [
                {
                    "part": batch["part"][0].as_py(),
                    "offset": offset + bounds[start],
                    "length": bounds[end] - bounds[start],
                    "packed": pack_bits(ids[bounds[start] : bounds[end]], width),
                    "doc_ids": batch["doc_id"][start:end].to_pylist(),
                    "doc_lengths": lengths[start:end],
                }
                for start, end in split_by_size(lengths, block_ids)
            ]
            offset += len(ids)
            yield pa.RecordBatch.from_pylist(blocks, arrow_schema)

    arrow_schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))
    _sort_into_parts(docs).mapInArrow(encode, _BLOCK_SCHEMA).write.options(
        **_FILE_OPTIONS
    ).parquet(f"{path}/blocks")

    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("length").alias("part_length"))
    part_start = F.sum("part_length").over(Window.orderBy("part")) - col("part_length")
    parts.withColumn("part_start", part_start).write.parquet(f"{path}/parts")
    (Location(spark, path) / "_format.json").write_text(
        json.dumps({"width": width, "end_id": end_id})
    )
    return TokenCorpus(spark, path)


class TokenCorpus:
    """Reader for the output of `write_tokens`. `ids` is a binary column of little-endian 32-bit integers."""

    def __init__(self, spark: SparkSession, path: str):
        metadata = json.loads((Location(spark, path) / "_format.json").read_text())
        self.width = metadata["width"]
        self.end_id = metadata["end_id"]
        self._blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
        self._parts = broadcast_if_small(
            spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` offset in the stream, and `ids` including the end id."""
        width = self.width

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _iter_rows(batches):
                ids = unpack_bits(block["packed"], width, 0, block["length"])
                starts = np.cumsum([0, *block["doc_lengths"][:-1]])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(block["doc_ids"], pa.int64()),
                        "start": block["start"] + starts,
                        "ids": [
                            document.tobytes() for document in np.split(ids, starts[1:])
                        ],
                    }
                )

        return self._placed(self._blocks).mapInArrow(
            unpack, "doc_id long, start long, ids binary"
        )

    def between(self, start: int, end: int) -> DataFrame:
        """Return the tokens from `start` to `end` (exclusive), as one (`start`, `ids`) row per block.

        Only row groups that overlap the range are read, and only the requested ids are unpacked.
        """
        width = self.width

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _iter_rows(batches):
                skip = max(start - block["start"], 0)
                stop = min(end - block["start"], block["length"])
                if skip < stop:
                    ids = unpack_bits(block["packed"], width, skip, stop)
                    yield pa.record_batch(
                        {"start": [block["start"] + skip], "ids": [ids.tobytes()]}
                    )

        part_start = col("part_start")
        matching_parts = self._parts.where(
            (part_start < end) & (part_start + col("part_length") > start)
        )
        min_part, max_part, base = map(
            lit,
            matching_parts.agg(F.min("part"), F.max("part"), F.min(part_start)).first(),
        )
        candidates = self._blocks.where(
            col("part").between(min_part, max_part) & (col("offset") < end - base)
        )
        at_or_before_start = (col("part") == min_part) & (col("offset") <= start - base)
        start_offset = (
            candidates.where(at_or_before_start).agg(F.max("offset")).first()[0] or 0
        )
        matching_blocks = candidates.where(
            (col("part") > min_part) | (col("offset") >= start_offset)
        )
        blocks_with_start = self._placed(matching_blocks).select(
            "start", "length", "packed"
        )
        return blocks_with_start.mapInArrow(unpack, "start long, ids binary")

    def _placed(self, blocks: DataFrame) -> DataFrame:
        return blocks.join(self._parts, "part").withColumn(
            "start", col("part_start") + col("offset")
        )


def _sort_into_parts(docs: DataFrame) -> DataFrame:
    """Range-partition and sort the texts, salting by source partition so that identical rows can be split."""
    sort_keys = [asc_nulls_last("doc_id"), "content"]
    return (
        docs.select(
            doc_id(),
            sanitised_text().alias("text"),
            spark_partition_id().alias("origin"),
        )
        .withColumn("content", xxhash64("text"))
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select(spark_partition_id().alias("part"), "doc_id", "text")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
