"""Count hashed keys across one corpus and look up the counts while scanning another."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from tripflow.llm.arrays import indexes
from tripflow.llm.count_stores import CountStore, PackedShards, look_up, assign_shards
from tripflow.llm.frames import store
from tripflow.llm.hashing import iter_text_blocks
from tripflow.storage import temporary_folder

# Bytes of text per shard. The shard count scales with the corpus, keeping shard size bounded.
SHARD_TEXT_BYTES = 4 << 20
# Texts are tokenized one block at a time, and keys are pre-aggregated across several blocks.
_BLOCK_BYTES = 1 << 20
_COUNTED_TOGETHER_BYTES = 8 << 20
_KEYS_PER_BATCH = 1 << 18
# When counts are not broadcast, key lookups are batched over this many bytes of text.
ASKED_TOGETHER_BYTES = 4 << 20
# Keys are larger than their texts, so lookups run in waves that each release their shuffle files.
_WAVES = 2
# By default, Parquet buffers 100 rows before checking their size.
_LARGE_ROWS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}
_MARK = b"sharded counts"

_SHARD = "store bigint, shard bigint, payload binary, size bigint, distinct bigint, total bigint"
_QUESTION = "store bigint, shard bigint, asked binary, block bigint"
_ANSWER = "store bigint, shard bigint, block bigint, codes binary"

# Maps a block of texts to one array of keys per store, including duplicates.
KeyExtractor = Callable[[pa.Array], Sequence[np.ndarray]]
# Maps keys to their counts in one store.
CountReader = Callable[[np.ndarray], np.ndarray]
ResultBuilder = Callable[[pa.RecordBatch, Sequence[CountReader]], pa.RecordBatch]


def _split_by_shard(
    number: int, keys: np.ndarray, n_shards: int, **values: np.ndarray
) -> dict:
    """Split the value arrays into columns with one row per shard. ``keys`` must be sorted."""
    shards, starts = np.unique(assign_shards(keys, n_shards), return_index=True)
    columns = {"store": np.full(len(shards), number), "shard": shards}
    for name, array in values.items():
        columns[name] = [chunk.tobytes() for chunk in np.split(array, starts[1:])]
    return columns


def _iter_key_counts(
    key_arrays: Sequence[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of sorted keys and their counts. A key may span consecutive batches."""
    sorted_keys = np.concatenate(key_arrays)
    sorted_keys.sort()
    for start in range(0, len(sorted_keys), _KEYS_PER_BATCH):
        keys, counts = np.unique(
            sorted_keys[start : start + _KEYS_PER_BATCH], return_counts=True
        )
        yield keys, counts.astype(np.uint32)


def _concat_to_numpy(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch], key_type: type
) -> tuple[np.ndarray, np.ndarray]:
    """Sum a shard's partial counts incrementally, in memory proportional to its distinct keys."""

    def sum_by_key(partial_counts: list) -> tuple[np.ndarray, np.ndarray]:
        all_keys, counts = map(np.concatenate, zip(*partial_counts))
        keys, inverse = np.unique(all_keys, return_inverse=True)
        return keys, np.bincount(inverse, counts).astype(np.int64)

    partial_counts = []
    for batch in batches:
        partial_counts.append(
            (
                _concat_to_numpy(batch["seen"], key_type),
                _concat_to_numpy(batch["counts"], np.uint32),
            )
        )
        if sum(len(keys) for keys, _ in partial_counts) > 2 * len(partial_counts[0][0]):
            partial_counts = [sum_by_key(partial_counts)]
    return sum_by_key(partial_counts)


def _count_texts_and_bytes(texts: DataFrame) -> tuple[int, int]:
    """Return the number of texts and their total bytes, including one terminator byte per text."""
    n_texts, total_bytes = texts.agg(
        count("*"), F.sum(octet_length("text") + 1)
    ).first()
    return n_texts, total_bytes or 0


def _memory_map_broadcast(broadcast: Broadcast) -> np.ndarray:
    """Return the broadcast bytes starting at ``_MARK``, sharing one copy per executor.

    Accessing ``value`` would load a separate copy in every Python worker, so the executor's backing
    file is memory-mapped instead. Encrypted broadcasts have no such file and fall back to ``value``.
    """
    path = getattr(broadcast, "_path", None)
    data = np.frombuffer(
        np.memmap(path, mode="r") if path else broadcast.value, np.uint8
    )
    return data[data[:256].tobytes().index(_MARK) :]


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each block to one compressed value, keeping its rows together without a shuffle."""
    write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for block in iter_text_blocks(batches, ASKED_TOGETHER_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=write_options) as writer:
            writer.write_batch(block)
        yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


def _deserialize_block(rows: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_py()).read_next_batch()


def _distinct_keys(
    block: pa.RecordBatch, extract_keys: KeyExtractor
) -> Iterator[np.ndarray]:
    """Yield the sorted distinct keys in a block of texts, one array per store."""
    extracted_keys = (
        extract_keys(chunk["text"]) for chunk in iter_text_blocks([block], _BLOCK_BYTES)
    )
    for key_arrays in zip(*extracted_keys):
        yield np.unique(np.concatenate(key_arrays), return_counts=True)[0]


def _lookup_shard_codes(
    count_store: CountStore, payload: np.ndarray, requests: pa.RecordBatch
) -> pa.RecordBatch:
    """Look up each request's ``asked`` keys in one shard and replace them with their ``codes``."""
    keys = _concat_to_numpy(requests["asked"], count_store.key_type)
    codes = count_store.probe(
        PackedShards(np.array([0, len(payload)]), payload), keys.astype(np.uint64)
    )
    ends = np.cumsum(pc.binary_length(requests["asked"]).to_numpy()) // keys.itemsize
    codes_per_request = [chunk.tobytes() for chunk in np.split(codes, ends)[:-1]]
    request_ids = requests.select(["store", "shard", "block"])
    return request_ids.append_column("codes", pa.array(codes_per_request, pa.binary()))


@dataclass(frozen=True)
class ShardedCounts:
    """A materialized table with one row per store and shard, created by :func:`count_keys`.

    Each row has a ``payload`` of ``size`` bytes and its ``distinct`` and ``total`` key counts.
    """

    shards: DataFrame
    stores: Sequence[CountStore]
    keys_of: KeyExtractor
    n_shards: int
    n_texts: int

    def consult(
        self,
        texts: DataFrame,
        build_result: ResultBuilder,
        schema: StructType,
        broadcast_bytes: int,
    ) -> DataFrame:
        """Apply ``build_result`` to each block of rows, passing it one count reader per store.

        Counts that fit in ``broadcast_bytes`` are broadcast to avoid shuffling the texts. Otherwise,
        keys are shuffled to their shards and counts are shuffled back. The result is the same.
        """
        total_bytes = self.shards.agg(F.sum("size")).first()[0] or 0
        if total_bytes > broadcast_bytes:
            return self._consult_in_place(texts, build_result, schema)
        stores, (offsets, broadcast) = self.stores, self._broadcast()

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            data = _memory_map_broadcast(broadcast)
            readers = [
                partial(count_store.read, PackedShards(store_offsets, data))
                for count_store, store_offsets in zip(stores, offsets)
            ]
            for block in iter_text_blocks(batches, _BLOCK_BYTES):
                yield build_result(block, readers)

        try:
            return store(texts.mapInArrow(process_partition, schema))
        finally:
            broadcast.destroy()

    def _broadcast(self) -> tuple[np.ndarray, Broadcast]:
        """Broadcast the concatenated shards and return each store's offsets with the broadcast."""
        sizes = np.zeros((len(self.stores), self.n_shards + 1), np.int64)
        for store_id, shard_id, size in self.shards.select(
            "store", "shard", "size"
        ).collect():
            sizes[store_id, shard_id + 1] = size
        offsets = len(_MARK) + sizes.cumsum().reshape(sizes.shape)
        data = bytearray(int(offsets.max()))
        data[: len(_MARK)] = _MARK
        payloads = self.shards.select("store", "shard", "payload")
        for store_id, shard_id, payload in payloads.toLocalIterator():
            data[offsets[store_id, shard_id] : offsets[store_id, shard_id + 1]] = (
                payload
            )
        return offsets, self.shards.sparkSession.sparkContext.broadcast(data)

    def _consult_in_place(
        self, texts: DataFrame, build_result: ResultBuilder, schema: StructType
    ) -> DataFrame:
        stores = self.stores
        extract_keys = self.keys_of
        n_shards = self.n_shards

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, block_id in zip(batch["rows"], batch["block"]):
                    for store_id, keys in enumerate(
                        _distinct_keys(_deserialize_block(rows), extract_keys)
                    ):
                        lookup_keys = keys.astype(stores[store_id].key_type)
                        requests = pa.record_batch(
                            _split_by_shard(store_id, keys, n_shards, asked=lookup_keys)
                        )
                        yield requests.append_column(
                            "block", pa.repeat(block_id, len(requests))
                        )

        def process_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_shard_key = payload = None
            for batch in batches:
                shard_keys = (
                    batch["store"].to_numpy() * n_shards + batch["shard"].to_numpy()
                )
                shard_ranges = np.unique(
                    shard_keys, return_index=True, return_counts=True
                )
                for shard_key, start, length in zip(*shard_ranges):
                    rows = batch.slice(start, length)
                    if shard_key != current_shard_key:
                        current_shard_key = shard_key
                        payload = _concat_to_numpy(
                            rows["payload"][:1].drop_null(), np.uint8
                        )
                    requests = rows.slice(rows["asked"].null_count)
                    yield _lookup_shard_codes(
                        stores[shard_key // n_shards], payload, requests
                    )

        def build_block_result(
            serialized_blocks: pa.Table, responses: pa.Table
        ) -> pa.Table:
            block = _deserialize_block(serialized_blocks["rows"][0])
            readers = []
            for store_id, (count_store, keys) in enumerate(
                zip(stores, _distinct_keys(block, extract_keys))
            ):
                store_responses = responses.filter(
                    pc.equal(responses["store"], store_id)
                ).sort_by("shard")
                counts = count_store.decode(
                    _concat_to_numpy(store_responses["codes"], count_store.code_type)
                )
                readers.append(partial(look_up, keys, counts))
            chunks = iter_text_blocks([block], _BLOCK_BYTES)
            return pa.Table.from_batches(
                [build_result(chunk, readers) for chunk in chunks]
            )

        def run_lookups(wave: DataFrame, temp_dir: str) -> DataFrame:
            queued_requests = self._queue_at_shards(
                wave.mapInArrow(build_requests, _QUESTION), wave.count()
            )
            responses = queued_requests.mapInArrow(process_requests, _ANSWER)
            return store(responses, temp_dir, compression="zstd", **_LARGE_ROWS)

        with temporary_folder(texts.sparkSession, "counts") as temp_dir:
            serialized_blocks = texts.mapInArrow(_serialize_blocks, "rows binary")
            blocks_with_ids = serialized_blocks.withColumn(
                "block", monotonically_increasing_id()
            )
            blocks = store(blocks_with_ids, temp_dir, **_LARGE_ROWS)
            waves = (
                blocks.filter(pmod(F.hash("block"), _WAVES) == n) for n in range(_WAVES)
            )
            responses = reduce(
                DataFrame.union, (run_lookups(wave, temp_dir) for wave in waves)
            )
            cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
            return store(cogrouped.applyInArrow(build_block_result, schema))

    def _queue_at_shards(self, requests: DataFrame, n_blocks: int) -> DataFrame:
        """Co-partition requests with their shard, sorting ``payload`` first so lookups can stream.

        Each block requests a key only once, regardless of its frequency. If there is much more text
        to score than was counted, requests are salted by block and shards are replicated per salt.
        """
        n_salts = lit(max(1, n_blocks // self.n_shards))
        exploded_salts = explode(indexes(n_salts)).alias("lane")
        salted_requests = requests.withColumn("lane", pmod(xxhash64("block"), n_salts))
        return (
            self.shards.select("store", "shard", "payload", exploded_salts)
            .unionByName(salted_requests, allowMissingColumns=True)
            .repartition("store", "shard", "lane")
            .sortWithinPartitions("store", "shard", asc_nulls_first("block"))
        )


def count_keys(
    texts: DataFrame, extract_keys: KeyExtractor, stores: Sequence[CountStore]
) -> ShardedCounts:
    """Count the keys in each ``text``, which must not be null, and pack the counts into stores.

    Counts are pre-aggregated map-side in chunks of several megabytes of text. A frequent key is
    therefore shuffled about once per chunk, and a chunk's keys for one shard are sent as one row.
    """
    n_texts, text_bytes = _count_texts_and_bytes(texts)
    n_shards = max(1, math.ceil(text_bytes / SHARD_TEXT_BYTES))

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_blocks(batches, _COUNTED_TOGETHER_BYTES):
            extracted_keys = (
                extract_keys(block["text"])
                for block in iter_text_blocks([chunk], _BLOCK_BYTES)
            )
            for store_id, key_arrays in enumerate(zip(*extracted_keys)):
                for keys, counts in _iter_key_counts(key_arrays):
                    store_keys = keys.astype(stores[store_id].key_type)
                    columns = _split_by_shard(
                        store_id, keys, n_shards, seen=store_keys, counts=counts
                    )
                    yield pa.record_batch(columns)

    def pack_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        store_id, shard_id = (value.as_py() for value in group_key)
        keys, counts = _merge_partial_counts(batches, stores[store_id].key_type)
        payload = stores[store_id].pack(keys, counts)
        stats = {
            "size": [len(payload)],
            "distinct": [len(keys)],
            "total": [counts.sum()],
        }
        yield pa.record_batch(
            {"store": [store_id], "shard": [shard_id], "payload": [payload], **stats}
        )

    shards = (
        texts.select("text")
        .mapInArrow(
            compute_partial_counts,
            "store bigint, shard bigint, seen binary, counts binary",
        )
        .groupBy("store", "shard")
        .applyInArrow(pack_shard, _SHARD)
    )
    return ShardedCounts(
        store(shards, **_LARGE_ROWS), stores, extract_keys, n_shards, n_texts
    )
