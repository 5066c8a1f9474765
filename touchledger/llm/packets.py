"""Shuffle many small records by packing them into a few Spark rows.

A corpus has about as many shingles or windows as words, so one row for each would be several times the size of the
text. Instead, a task packs all its records for one address (a shuffle bucket) into a single compressed row, a packet.
"""

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from touchledger.llm.arrays import mark_run_starts, find_runs

PACKET_SCHEMA = "address int, lane int, records int, payload binary"
# Above this many addresses, per-address packets would hold too few records to justify the row overhead.
MOST_DIRECT_ADDRESSES = 8_192


@dataclass(frozen=True)
class Post:
    """Routes records to ``addresses`` shuffle buckets.

    Large bucket counts use a two-stage shuffle to avoid tiny packets. Records are first grouped by ranges of ``width``
    addresses, each salted by sender into ``width`` lanes. Each lane is then repacked and shuffled by final address.
    """

    addresses: int
    width: int

    @classmethod
    def serving(cls, n_addresses: int) -> "Post":
        """Create a router that, for large address counts, caps packets per sender at about ``sqrt(n_addresses)``."""
        return cls(
            n_addresses,
            isqrt(n_addresses) if n_addresses > MOST_DIRECT_ADDRESSES else 1,
        )

    def address_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to an address, preserving hash order."""
        return ((hashes >> 32) * self.addresses >> 32).astype(np.int64)

    def pack(self, salt: int, addresses: np.ndarray, records: np.ndarray) -> pa.Table:
        """Pack records into ``PACKET_SCHEMA`` rows. ``salt`` must be well distributed and stable across task retries."""
        if self.width > 1:
            records = make_records(
                _dtype_with_address(records.dtype),
                len(records),
                address=addresses,
                record=records,
            )
        return _pack(addresses // self.width, salt % self.width, records)

    def deliver(self, packets: DataFrame, layout: np.dtype) -> GroupedData:
        """Group packets by destination address, ready for ``unpack``."""

        def repack(lane: pa.Table) -> pa.Table:
            addressed_records = unpack(lane, _dtype_with_address(layout))
            return _pack(
                addressed_records["address"], 0, addressed_records["record"].copy()
            )

        if self.width > 1:
            packets = packets.groupBy("address", "lane").applyInArrow(
                repack, PACKET_SCHEMA
            )
        return packets.groupBy("address")


def unpack(packets: pa.Table, layout: np.dtype) -> np.ndarray:
    """Decompress all packets into a single array of records with dtype ``layout``."""
    lengths = packets["records"].to_pylist()
    codec = pa.Codec("zstd")
    record_bytes = np.empty((sum(lengths), layout.itemsize), np.uint8)
    offset = 0
    for length, payload in zip(lengths, packets["payload"], strict=True):
        byte_planes = np.frombuffer(
            codec.decompress(payload.as_buffer(), length * layout.itemsize), np.uint8
        )
        record_bytes[offset : offset + length] = byte_planes.reshape(-1, length).T
        offset += length
    return record_bytes.view(layout).ravel()


def get_destination(packets: pa.Table) -> int:
    """Return the destination address of a group of packets."""
    return packets["address"][0].as_py()


def make_records(
    layout: np.dtype, length: int, /, **fields: np.ndarray | int
) -> np.ndarray:
    """Create a structured array with the given fields set and all others zeroed."""
    records = np.zeros(length, layout)
    for name, values in fields.items():
        records[name] = values
    return records


def _dtype_with_address(layout: np.dtype) -> np.dtype:
    return np.dtype([("record", layout), ("address", "i4")])


def _pack(addresses: np.ndarray, lane: int, records: np.ndarray) -> pa.Table:
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    addresses = addresses[order]
    record_bytes = records.view(np.uint8).reshape(-1, records.itemsize)
    starts, lengths = find_runs(mark_run_starts(addresses))
    codec = pa.Codec("zstd", compression_level=1)
    # Transpose into byte planes (byte shuffle) so that bytes that are constant across records compress well.
    payloads = [
        codec.compress(
            record_bytes.take(order[start : start + length], axis=0).T.tobytes(),
            asbytes=True,
        )
        for start, length in zip(starts, lengths, strict=True)
    ]
    headers = {
        "address": addresses[starts],
        "lane": np.full(len(starts), lane),
        "records": lengths,
    }
    columns = {name: values.astype(np.int32) for name, values in headers.items()}
    return pa.table(columns | {"payload": pa.array(payloads, pa.binary())})
