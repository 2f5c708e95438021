"""Locate the members of a ZIP file from its central directory, using a few range reads and no extraction."""

import struct
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

ReadRange = Callable[[int, int], bytes]


@dataclass(frozen=True)
class RecordLayout:
    """The signature and struct format of the fixed-size part of a ZIP record type."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        """Validate the record's signature and length, and return the fields after the signature."""
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError(
                f"Expected a ZIP record that starts with {self.signature!r}."
            )
        return struct.unpack_from(self.fields, data, offset)[1:]


# Signatures and layouts of the ZIP format (APPNOTE 6.3, section 4.3). Unused fields are skipped as pad bytes.
END_OF_CENTRAL_DIRECTORY = RecordLayout(b"PK\x05\x06", "<4s6xHIIH")
ZIP64_LOCATOR = RecordLayout(b"PK\x06\x07", "<4s4xQ4x")
ZIP64_END = RecordLayout(b"PK\x06\x06", "<4s28xQQQ")
CENTRAL_HEADER = RecordLayout(b"PK\x01\x02", "<4s4xHH8xIIHHH8xI")
LOCAL_HEADER = RecordLayout(b"PK\x03\x04", "<4s22xHH")
ZIP64_EXTRA = 0x0001
ZIP64_SENTINEL = 0xFFFFFFFF
MAX_COMMENT_BYTES = 0xFFFF
ENCRYPTED_FLAG, UTF8_FLAG = 0x0001, 0x0800
STORED, DEFLATED = 0, 8
CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Member:
    """A central directory entry."""

    name: str
    method: int
    packed_size: int
    header_offset: int

    def data_offset(self, read_range: ReadRange) -> int:
        """Return the offset of the member's data. Its local and central headers may differ in length."""
        name_size, extra_size = LOCAL_HEADER.unpack(
            read_range(self.header_offset, LOCAL_HEADER.size)
        )
        return self.header_offset + LOCAL_HEADER.size + name_size + extra_size

    def chunks(self, read_range: ReadRange) -> Iterator[bytes]:
        """Yield the member's uncompressed contents in chunks."""
        if self.method not in (STORED, DEFLATED):
            raise ValueError(f"{self.name} is neither stored nor deflated.")
        start = self.data_offset(read_range)
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        for bytes_read in range(0, self.packed_size, CHUNK_BYTES):
            chunk = read_range(
                start + bytes_read, min(CHUNK_BYTES, self.packed_size - bytes_read)
            )
            yield chunk if self.method == STORED else decompressor.decompress(chunk)


def read_directory(read_range: ReadRange, file_size: int) -> list[Member]:
    """List the members of a ZIP or ZIP64 file, reading it through ``read_range(offset, length)``."""
    end_offset, (member_count, directory_size, directory_offset, _) = _find_end_record(
        read_range, file_size
    )
    locator_size = ZIP64_LOCATOR.size
    locator = (
        read_range(end_offset - locator_size, locator_size)
        if end_offset >= locator_size
        else b""
    )
    if locator.startswith(ZIP64_LOCATOR.signature):
        (record_offset,) = ZIP64_LOCATOR.unpack(locator)
        member_count, directory_size, directory_offset = ZIP64_END.unpack(
            read_range(record_offset, ZIP64_END.size)
        )

    directory = read_range(directory_offset, directory_size)
    pos = 0
    members = []
    for _ in range(member_count):
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = CENTRAL_HEADER.unpack(directory, pos)
        pos += CENTRAL_HEADER.size + name_size
        name = directory[pos - name_size : pos].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted.")
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset],
            directory[pos : pos + extra_size],
        )
        members.append(Member(name, method, compressed_size, header_offset))
        pos += extra_size + comment_size
    return members


def _find_end_record(read_range: ReadRange, file_size: int) -> tuple[int, tuple]:
    """Return the offset and fields of the last end-of-central-directory record whose comment ends exactly at EOF."""
    start = max(0, file_size - END_OF_CENTRAL_DIRECTORY.size - MAX_COMMENT_BYTES)
    tail = read_range(start, file_size - start)
    pos = tail.rfind(
        END_OF_CENTRAL_DIRECTORY.signature,
        0,
        max(
            0,
            len(tail)
            - END_OF_CENTRAL_DIRECTORY.size
            + len(END_OF_CENTRAL_DIRECTORY.signature),
        ),
    )
    while pos >= 0:
        fields = END_OF_CENTRAL_DIRECTORY.unpack(tail, pos)
        if pos + END_OF_CENTRAL_DIRECTORY.size + fields[-1] == len(tail):
            return start + pos, fields
        pos = tail.rfind(END_OF_CENTRAL_DIRECTORY.signature, 0, pos)
    raise ValueError(
        "There is no end of a central directory; this is not a complete ZIP file."
    )


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with values from the ZIP64 extra field, which stores only overflowed values."""
    overflow_count = values.count(ZIP64_SENTINEL)
    while overflow_count:
        if len(extra) < 4:
            raise ValueError("A ZIP64 extra field is missing.")
        tag, size = struct.unpack_from("<HH", extra)
        if tag == ZIP64_EXTRA:
            zip64_values = iter(struct.unpack_from(f"<{overflow_count}Q", extra, 4))
            return [
                next(zip64_values) if value == ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    return values
