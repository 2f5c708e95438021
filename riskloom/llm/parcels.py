"""Compressed columnar shuffle for per-word records, since a Spark row per word would be several times the corpus size.

Each task packs all its records for one destination ``address`` into a single row, called a packet. Spark groups the
packets by address, and the receiving task unpacks them back into NumPy columns. Callers choose the number of addresses
based on the data size, so that each receives a bounded number of records.
"""

import itertools
import math
import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from riskloom.llm.words import group_start_mask

Columns = dict[str, np.ndarray]

PACKET_SCHEMA = "address bigint, payload binary"
FAN_OUT = 4096


def concat_columns(batches: Sequence[Columns]) -> Columns:
    """Concatenate columnar batches row-wise, preserving order."""
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


def coalesce_batches(
    batches: Iterable[Columns], column: str, min_size: int
) -> Iterator[Columns]:
    """Merge consecutive batches until ``column`` has at least ``min_size`` values. The last batch may be smaller."""
    pending, count = [], 0
    for batch in batches:
        pending.append(batch)
        count += len(batch[column])
        if count >= min_size:
            merged = concat_columns(pending)
            pending = []
            count = 0
            yield merged
    if pending:
        yield concat_columns(pending)


def take_rows(columns: Columns, rows: np.ndarray | slice) -> Columns:
    """Select the given rows from every column."""
    return {name: values[rows] for name, values in columns.items()}


def compress(dtype: np.dtype, columns: Columns) -> bytes:
    """Encode and compress integer columns.

    Sorted columns use delta encoding and the rest use frame-of-reference encoding (offsets from the minimum), at the
    smallest byte width that fits. Values are split into byte planes, which are compressed one after another.
    """
    n_rows, planes = len(columns[dtype.names[0]]), []
    header = [n_rows]
    for name in dtype.names if n_rows else ():
        values = columns[name].astype(np.int64)
        is_sorted = (values[1:] >= values[:-1]).all()
        base = values[0] if is_sorted else values.min()
        if is_sorted:
            values[1:], values[0] = values[1:] - values[:-1], 0
        else:
            values -= base
        width = (int(values.view(np.uint64).max()).bit_length() + 7) // 8
        header += [base, width, is_sorted]
        planes += [values.view(np.uint8)[byte::8] for byte in range(width)]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        8 * len(header) + n_rows * len(planes)
    )
    parts = [np.array(header, np.int64), *planes]
    blocks = [
        stream.compress(part.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join([*blocks, stream.flush()])


def decompress(dtype: np.dtype, payloads: Iterable[bytes]) -> Columns:
    """Decode any number of payloads produced by ``compress`` and concatenate their records."""
    buffers = list(map(zstandard.ZstdDecompressor().decompress, payloads))
    row_counts = [int.from_bytes(buffer[:8], "little") for buffer in buffers]
    columns = {name: np.empty(sum(row_counts), dtype[name]) for name in dtype.names}
    for buffer, n_rows, end in zip(
        buffers, row_counts, itertools.accumulate(row_counts)
    ):
        offset = 8 + 24 * len(dtype)
        for name, (base, width, is_sorted) in zip(
            dtype.names, struct.iter_unpack("<3q", buffer[8:offset])
        ):
            values = np.zeros(n_rows if width else 1, np.int64)
            for byte in range(width):
                values.view(np.uint8)[byte::8] = np.frombuffer(
                    buffer, np.uint8, n_rows, offset
                )
                offset += n_rows
            columns[name][end - n_rows : end] = (
                values.cumsum() if is_sorted else values
            ) + base
    return columns


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records with the given NumPy ``fields`` to roughly ``addresses`` evenly distributed destinations.

    With many destinations, a task would have only a few records for each. Packets are then shuffled in multiple stages
    with a fan-out of at most ``fan_out`` and repacked in between, which keeps them large without changing the result.
    """

    fields: Sequence[tuple[str, str]]
    addresses: int
    fan_out: int = FAN_OUT

    def address_of(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition 64-bit hashes across the addresses, so that sorted hashes stay sorted and compress well."""
        return (
            (hashes >> np.uint64(32)) * np.uint64(self.addresses) >> np.uint64(32)
        ).astype(np.int64)

    def pack(self, address: np.ndarray, columns: Columns) -> pa.Table:
        """Pack records into ``PACKET_SCHEMA`` rows for the first shuffle stage, routing each by its address."""
        return self._pack({**columns, "address": address}, self.fan_out)

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Route packets through every shuffle stage except the last, which is the caller's grouping by ``address``."""
        n_buckets = self.fan_out
        while n_buckets < self.addresses:
            packets = self._relay(packets, n_buckets)
            n_buckets *= self.fan_out
        return packets

    def unpack(self, packets: pa.Table) -> Columns:
        """Return the records in the packets for one address, in no particular order."""
        return decompress(
            self._layout(), (payload.as_py() for payload in packets["payload"])
        )

    def _layout(self) -> np.dtype:
        return np.dtype([*self.fields, ("address", "<i8")])

    def _pack(self, columns: Columns, n_buckets: int) -> pa.Table:
        buckets = (
            columns["address"] % n_buckets
            if n_buckets < self.addresses
            else columns["address"]
        )
        order = np.argsort(buckets, kind="stable")
        starts = np.flatnonzero(group_start_mask(buckets[order]))
        dtype = self._layout()
        payload_columns = {name: columns[name] for name in dtype.names}
        payloads = [
            compress(dtype, take_rows(payload_columns, rows))
            for rows in np.split(order, starts)[1:]
        ]
        addresses = pa.array(buckets[order[starts]], pa.int64())
        return pa.table(
            {"address": addresses, "payload": pa.array(payloads, pa.binary())}
        )

    def _relay(self, packets: DataFrame, n_buckets: int) -> DataFrame:
        def repack(group: pa.Table) -> pa.Table:
            return self._pack(self.unpack(group), n_buckets * self.fan_out)

        salt = pmod(xxhash64("payload"), lit(math.ceil(self.addresses / n_buckets)))
        return (
            packets.withColumn("lane", salt)
            .groupBy("address", "lane")
            .applyInArrow(repack, PACKET_SCHEMA)
        )
