"""Encode a corpus as compact token blocks and compute corpus-wide sums for each block's unigrams or bigrams."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from riskloom.llm.parcels import (
    PACKET_SCHEMA,
    Columns,
    ShuffleRouter,
    compress,
    decompress,
    coalesce_batches,
    take_rows,
)
from riskloom.llm.staging import limit_python_batches, materialize
from riskloom.llm.words import Words, distinct, mix, split_batches

END_KEY = np.uint64(0)
NO_OWNER = np.iinfo(np.int64).min
BLOCK_DTYPES = {
    "documents": np.dtype(
        [("doc_id", "<i8"), ("has_id", "?"), ("training", "?"), ("length", "<i8")]
    ),
    "tokens": np.dtype([("word", "<i8")]),
    "words": np.dtype([("key", "<u8")]),
}


def token_blocks(documents: DataFrame, block_tokens: int) -> DataFrame:
    """Encode ``doc_id``, ``training`` and ``text`` into materialized blocks of whole documents.

    Each block is a row with an ``address`` and one binary column per entry in ``BLOCK_DTYPES``. Tokens are the
    ASCII-lowercased words plus an end-of-document token. A block stores its own sorted vocabulary of 64-bit word
    hashes, and each token as an index into that vocabulary.
    """

    def tokenize(batch: pa.RecordBatch) -> Columns:
        words = Words.of(pc.ascii_lower(batch["text"]))
        return {
            "key": np.insert(words.hashes(), words.offsets[1:], END_KEY),
            "length": words.counts() + 1,
            "doc_id": batch["doc_id"].fill_null(0).to_numpy(),
            "has_id": batch["doc_id"].is_valid().to_numpy(zero_copy_only=False),
            "training": batch["training"].to_numpy(zero_copy_only=False),
        }

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, block in enumerate(
            coalesce_batches(
                map(tokenize, split_batches(batches, block_tokens)), "key", block_tokens
            )
        ):
            unique_indices, block["word"] = distinct(block["key"])
            block["key"] = block["key"][unique_indices]
            address = mix(
                np.array(
                    [TaskContext.get().partitionId() << 32 | block_index], np.uint64
                )
            ).view(np.int64)
            payloads = {
                name: [compress(dtype, block)] for name, dtype in BLOCK_DTYPES.items()
            }
            yield pa.record_batch({"address": address, **payloads})

    limit_python_batches(documents.sparkSession)
    return materialize(
        documents.mapInArrow(
            encode, "address bigint, documents binary, tokens binary, words binary"
        )
    )


@dataclass(frozen=True)
class Block:
    """All packets shuffled to one block, tagged by part name."""

    parcels: pa.Table

    @property
    def address(self) -> int:
        return self.parcels["address"][0].as_py()

    def part(self, name: str) -> pa.Table:
        """Return the packets of the named part."""
        return self.parcels.filter(pc.equal(self.parcels["part"], name))

    def read(self, name: str, dtype: np.dtype | None = None) -> Columns:
        """Decompress the named part using ``dtype``, which defaults to its entry in ``BLOCK_DTYPES``."""
        return decompress(
            BLOCK_DTYPES[name] if dtype is None else dtype,
            self.part(name)["payload"].to_pylist(),
        )


def split_block_columns(blocks_df: DataFrame, *names: str) -> dict[str, DataFrame]:
    """Split a DataFrame with one row per block into one packet DataFrame per named binary column."""
    return {
        name: blocks_df.select("address", col(name).alias("payload")) for name in names
    }


def map_blocks(
    func: Callable[[Block], pa.Table], schema: str, parts: dict[str, DataFrame]
) -> DataFrame:
    """Group the parts by block address and apply ``func`` to each block."""

    def apply(packets: pa.Table) -> pa.Table:
        return func(Block(packets))

    tagged_dfs = [
        df.select("address", "payload", lit(name).alias("part"))
        for name, df in parts.items()
    ]
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("address")
        .applyInArrow(apply, schema)
    )


@dataclass(frozen=True)
class KeyedSums:
    """Sums values by 64-bit key across all blocks and returns to each block the totals for the keys it requested.

    Keys are hash-partitioned into ``groups``. A block emits each key once, so even the most frequent word costs at most
    one record per block. ``derived`` names additional result columns per key. If ``elect`` is set, the ``owned`` flag
    is true for exactly one of the blocks that emitted a key.
    """

    summed: Sequence[str]
    groups: int
    blocks: int
    derived: Sequence[str] = ()
    elect: bool = False

    def requests(
        self,
        aggregate_block: Callable[[Block], Columns],
        parts: dict[str, DataFrame],
        reply: bool = True,
    ) -> DataFrame:
        """Pack each block's partial sums into request packets.

        ``aggregate_block`` returns a block's sorted, distinct ``key`` values and any of the summed columns.
        """
        router = self._outward()

        def pack_requests(block: Block) -> pa.Table:
            partials = aggregate_block(block)
            num_keys = len(partials["key"])
            origin = {
                "sender": np.broadcast_to(
                    block.address if reply else NO_OWNER, num_keys
                ),
                "slot": np.arange(num_keys),
            }
            zeros = dict.fromkeys(self.summed, np.broadcast_to(0, num_keys))
            return router.pack(
                router.address_of(partials["key"]), zeros | partials | origin
            )

        return map_blocks(pack_requests, PACKET_SCHEMA, parts)

    def answer(
        self,
        requests_df: DataFrame,
        finalize: Callable[[Columns], tuple[Columns, Sequence[float]]] = lambda sums: (
            {},
            [],
        ),
    ) -> tuple[DataFrame, DataFrame]:
        """Sum the requests by key. ``finalize`` maps a group's keys and sums to derived columns and summary statistics.

        Returns the reply packets for the blocks, and the ``total`` of each statistic across groups, indexed by ``pos``.
        """
        request_router = self._outward()
        reply_router = self._homeward()

        def aggregate_requests(packets: pa.Table) -> pa.Table:
            partials = request_router.unpack(packets)
            unique_indices, key_ids = distinct(partials["key"])
            sums = {
                name: np.bincount(key_ids, partials.pop(name)).astype(np.int64)
                for name in self.summed
            }
            derived, stats = finalize({"key": partials["key"][unique_indices], **sums})
            reply_indices = np.flatnonzero(partials["sender"] != NO_OWNER)
            replies = take_rows(sums | derived, key_ids[reply_indices]) | {
                "slot": partials["slot"][reply_indices]
            }
            if self.elect:
                priorities = mix(partials["key"] ^ partials["sender"].view(np.uint64))
                max_priorities = np.zeros(len(unique_indices), np.uint64)
                np.maximum.at(max_priorities, key_ids, priorities)
                replies["owned"] = (priorities == max_priorities[key_ids])[
                    reply_indices
                ]
            summary = pa.table(
                {"figures": pa.array([list(map(float, stats))], pa.list_(pa.float64()))}
            )
            reply_packets = reply_router.pack(
                partials["sender"][reply_indices], replies
            )
            return pa.concat_tables([reply_packets, summary], promote_options="default")

        grouped = request_router.deliver(requests_df).groupBy("address")
        results_df = materialize(
            grouped.applyInArrow(
                aggregate_requests, f"{PACKET_SCHEMA}, figures array<double>"
            )
        )
        totals_df = (
            results_df.select(posexplode("figures"))
            .groupBy("pos")
            .agg(F.sum("col").alias("total"))
        )
        return reply_router.deliver(results_df.drop("figures").dropna()), totals_df

    def read(self, block: Block, name: str) -> Columns:
        """Unpack the replies in the named part of a block, in the order the keys were requested."""
        replies = self._homeward().unpack(block.part(name))
        del replies["address"]
        return take_rows(replies, np.argsort(replies.pop("slot"), kind="stable"))

    def _outward(self) -> ShuffleRouter:
        return ShuffleRouter(
            [
                ("key", "<u8"),
                ("sender", "<i8"),
                ("slot", "<u4"),
                *_int64_fields(self.summed),
            ],
            self.groups,
        )

    def _homeward(self) -> ShuffleRouter:
        flags = [("owned", "?")] if self.elect else []
        return ShuffleRouter(
            [("slot", "<u4"), *flags, *_int64_fields([*self.summed, *self.derived])],
            self.blocks,
        )


def _int64_fields(names: Sequence[str]) -> list[tuple[str, str]]:
    return [(name, "<i8") for name in names]
