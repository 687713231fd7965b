"""Pack documents into fixed-length training sequences by concatenating and splitting.

The first pass tokenizes each partition and stores every document with its offset in that partition. Prefix sums
over the partitions' token totals convert those to offsets in a global token stream, which the second pass splits at
every multiple of the sequence length. No text or tokens are shuffled, and only the final sequence needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gameshelf.llm.arrays import (
    get_bytes_and_offsets,
    build_list_array,
    counts_to_offsets,
    make_text_udf,
    slice_by_bytes,
)
from gameshelf.llm.columns import to_valid_text
from gameshelf.llm.tokenizing import ID_BYTES, Encoder
from gameshelf.operators.lookup import lookup_join
from gameshelf.operators.ordering import with_running_totals_and_lags
from gameshelf.sources.scratch import scratch_table

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
PAD_TOKEN_ID = 0

_SLICE_BYTES = 1 << 21


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per document segment.

    The columns are ``doc_id``, ``start`` (the segment's token offset in the document), ``length``, ``ids``
    (little-endian uint32), ``doc_tokens``, ``sequence_id`` and ``offset`` (in the sequence). Documents are packed in
    the input's partition and row order, so sort or shuffle the input to control their order.

    ``end_id`` is appended to every document and is the only token of a null or empty text. A long text spans as many
    sequences as it needs. Every row is packed, including duplicates and rows with null ids. Other columns are
    ignored, and empty input gives empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    texts = docs.select(
        F.col(id_col).alias("doc_id"), to_valid_text(text_col).alias("text")
    )
    # Materialize so that the totals and the offsets come from the same task attempt.
    tokens = scratch_table(_tokenized(texts, Encoder.from_file(tokenizer_file), end_id))
    return _split_at_sequence_boundaries(_with_global_offsets(tokens), sequence_length)


def build_sequences(
    segments: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    pad_id: int = PAD_TOKEN_ID,
) -> DataFrame:
    """Assemble ``pack_documents`` segments into training rows: ``sequence_id``, padded ``ids`` and ``boundaries``."""

    def unpack_token_ids(packed: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(packed)
        return build_list_array(offsets // ID_BYTES, data.view("<u4"))

    segment = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment)).alias("pieces")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        sequence_length * ID_BYTES,
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        make_text_udf(unpack_token_ids, "array<int>")(padded).alias("ids"),
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenized(texts: DataFrame, encoder: Encoder, end_id: int) -> DataFrame:
    """Return each document's token ``ids``, token count, partition id and token offset within the partition."""
    # The vocabulary has a fixed size. Broadcast only the encoder's attributes, which deserialize without this package.
    encoder_state = texts.sparkSession.sparkContext.broadcast(vars(encoder))
    token_fields = StructType.fromDDL(
        "ids binary, doc_tokens bigint, part bigint, in_part bigint"
    )
    schema = StructType([texts.schema["doc_id"], *token_fields])
    eos_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = Encoder(**encoder_state.value).encode
        partition_id = TaskContext.get().partitionId()
        next_offset = 0
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _SLICE_BYTES):
                ids = pc.binary_join_element_wise(
                    encode(batch["text"][rows]), eos_bytes, b""
                )
                counts = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_BYTES
                offsets = next_offset + counts_to_offsets(counts)
                next_offset = offsets[-1]
                columns = [
                    batch["doc_id"][rows],
                    ids,
                    counts,
                    pa.repeat(partition_id, len(ids)),
                    offsets[:-1],
                ]
                yield pa.record_batch(columns, schema.names)

    return texts.mapInArrow(tokenize_partition, schema)


def _with_global_offsets(tokens: DataFrame) -> DataFrame:
    """Add ``first``, the offset of each document's first token in the global token stream."""
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    offsets = with_running_totals_and_lags(
        totals, [], ["part"], totals={"base": F.col("total")}
    ).select("part", "base")
    return lookup_join(tokens, scratch_table(offsets), ["part"]).withColumn(
        "first", F.col("base") + F.col("in_part")
    )


def _split_at_sequence_boundaries(tokens: DataFrame, sequence_length: int) -> DataFrame:
    doc_offset = F.col("first")
    start = F.col("start")
    length = F.col("length")
    sequence_ids = F.expr(
        f"sequence(first div {sequence_length}, (first + doc_tokens - 1) div {sequence_length})"
    )
    sequence_start = F.col("sequence_id") * sequence_length
    return (
        tokens.withColumn("sequence_id", F.explode(sequence_ids))
        .withColumn("start", F.greatest(sequence_start - doc_offset, F.lit(0)))
        .withColumn(
            "length",
            F.least(sequence_start + sequence_length - doc_offset, "doc_tokens")
            - start,
        )
        .select(
            "doc_id",
            "start",
            "length",
            F.substring("ids", start * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
            "doc_tokens",
            "sequence_id",
            (doc_offset + start - sequence_start).alias("offset"),
        )
    )
