"""Stream ZIP members in chunks and detect corrupt archives."""

import io
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate, pairwise
from typing import BinaryIO
from zipfile import ZipFile, ZipInfo

# The only reason code that is unrelated to a file's content, so the failure may be temporary.
CANNOT_OPEN = "cannot_open"

_CHUNK_BYTES = 1 << 18


class UnreadableFileError(Exception):
    """Raised when a file can't be read. The arguments are a reason code and a description."""


class TransientReadError(Exception):
    """Raised when storage fails during a read. The file itself may be valid, so the task should be retried."""


@contextmanager
def _translate_zip_errors() -> Iterator[None]:
    try:
        yield
    except (MemoryError, TransientReadError):
        raise
    except Exception as error:
        # Each compression codec raises its own exception type for corrupt data.
        raise UnreadableFileError("not_zip", repr(error)) from error


class ZipPackage:
    """A ZIP archive. Checksums are validated on read, so `verify` decompresses only members not yet fully read."""

    def __init__(self, source: BinaryIO):
        self.size = source.seek(0, io.SEEK_END)
        if not self.size:
            raise UnreadableFileError("empty", "the file has no bytes")
        with _translate_zip_errors():
            self._zip = ZipFile(source)
        self.members = self._zip.infolist()
        self.by_name = self._zip.NameToInfo
        self._intact: set[ZipInfo] = set()

    def chunks(self, member: ZipInfo) -> Iterator[bytes]:
        """Yield the member's decompressed bytes in chunks."""
        with _translate_zip_errors(), self._zip.open(member) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                yield chunk
        self._intact.add(member)

    def read(self, member: ZipInfo | str) -> bytes:
        """Return the full contents of a member, given its `ZipInfo` or name."""
        return b"".join(
            self.chunks(self.by_name[member] if isinstance(member, str) else member)
        )

    def verify(self, members: list[ZipInfo] | None = None) -> None:
        """Raise `UnreadableFileError` if any of the given members (all by default) is corrupt."""
        for member in self.members if members is None else members:
            if member not in self._intact:
                for _ in self.chunks(member):
                    pass

    def extents(self, member_groups: list[list[ZipInfo]]) -> Iterator[list[list[int]]]:
        """Yield the sorted byte ranges covering each member group and the central directory, without decompressing."""
        central_dir_offset = self._zip.start_dir
        starts = {
            member.header_offset
            for member in self.members
            if 0 <= member.header_offset < central_dir_offset
        }
        end_by_start = dict(pairwise([*sorted(starts), central_dir_offset, self.size]))
        for group in member_groups:
            ranges = []
            for start in (
                *sorted(starts.intersection(member.header_offset for member in group)),
                central_dir_offset,
            ):
                if ranges and ranges[-1][1] == start:
                    ranges[-1][1] = end_by_start[start]
                else:
                    ranges.append([start, end_by_start[start]])
            yield ranges


class SparseFile:
    """A file backed by concatenated byte ranges from `ZipPackage.extents`. All other bytes read as zeros."""

    def __init__(self, source: BinaryIO, extents: list[list[int]]):
        self._source, self._position = source, 0
        self._starts, self._ends = zip(*extents)
        self._offsets = list(
            accumulate((end - start for start, end in extents), initial=0)
        )

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origin = {
            io.SEEK_SET: 0,
            io.SEEK_CUR: self._position,
            io.SEEK_END: self._ends[-1],
        }[whence]
        self._position = max(origin + offset, 0)
        return self._position

    def read(self, size: int = -1) -> bytes:
        read_start = self._position
        remaining = max(self._ends[-1] - self._position, 0)
        data = bytearray(remaining if size < 0 else min(size, remaining))
        self._position += len(data)
        for i in range(
            bisect_right(self._ends, read_start),
            bisect_right(self._starts, self._position),
        ):
            start = max(self._starts[i], read_start)
            end = min(self._ends[i], self._position)
            self._source.seek(self._offsets[i] + start - self._starts[i])
            data[start - read_start : end - read_start] = self._source.read(end - start)
        return bytes(data)
