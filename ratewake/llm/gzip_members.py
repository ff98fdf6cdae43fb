"""Read multi-member gzip files, skipping corrupt members."""

import io
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b\x08"

# An input chunk of this size decompresses to at most about 8 MB.
_STEP_BYTES = 1 << 13
# Members whose content exceeds this buffer limit are decompressed twice: to validate, then to read.
_HELD_BYTES = 1 << 24


class ValidMemberReader(io.RawIOBase):
    """Decompressed stream of the members of a seekable gzip file that pass their checksum.

    After corrupt data is skipped, one read returns empty so that content is not concatenated
    across the gap. ``ended`` distinguishes EOF from such a gap, and ``lost_bytes`` counts the
    compressed bytes skipped. A final member that is only truncated yields its partial content.
    """

    def __init__(self, file: BinaryIO):
        self.ended, self.lost_bytes = False, 0
        self._file = io.BufferedReader(file, 1 << 20)
        self._size = self._file.seek(0, io.SEEK_END)
        self._parts = self._content()
        self._pending = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        pending = self._pending or memoryview(next(self._parts, b""))
        size = min(len(buffer), len(pending))
        buffer[:size], self._pending = pending[:size], pending[size:]
        return size

    def _content(self) -> Iterator[bytes]:
        start = last_valid_end = 0
        is_truncated = False
        while start < self._size:
            try:
                chunks = self._verified(start)
            except (zlib.error, EOFError) as error:
                if start == last_valid_end:
                    is_truncated = isinstance(error, EOFError)
                start = self._next_start(start + 1)
                continue
            if start > last_valid_end:
                self.lost_bytes += start - last_valid_end
                yield b""
            start = last_valid_end = self._file.tell()
            is_truncated = False
            yield from chunks
        if is_truncated:
            with suppress(EOFError):
                yield from self._inflate(last_valid_end)
        else:
            self.lost_bytes += self._size - last_valid_end
        self.ended = True

    def _verified(self, start: int) -> Iterable[bytes]:
        chunks, size = [], 0
        for chunk in self._inflate(start):
            size += len(chunk)
            if size <= _HELD_BYTES:
                chunks.append(chunk)
        return chunks if size <= _HELD_BYTES else self._inflate(start)

    def _inflate(self, start: int) -> Iterator[bytes]:
        """Decompress the member at ``start``, leaving the file positioned at the member's end."""
        self._file.seek(start)
        decompressor = zlib.decompressobj(wbits=31)
        while not decompressor.eof:
            if not (data := self._file.read(_STEP_BYTES)):
                raise EOFError(f"the member at byte {start} is cut short")
            if chunk := decompressor.decompress(data):
                yield chunk
        self._file.seek(-len(decompressor.unused_data), io.SEEK_CUR)

    def _next_start(self, first: int) -> int:
        for offset in range(first, self._size, _STEP_BYTES):
            self._file.seek(offset)
            magic_index = self._file.read(_STEP_BYTES + len(GZIP_MAGIC) - 1).find(
                GZIP_MAGIC
            )
            if magic_index >= 0:
                return offset + magic_index
        return self._size
