"""Read a downloaded zip file inside a task. Members are streamed and never written to disk."""

import io
import lzma
import struct
import zipfile
import zlib
from typing import BinaryIO

from blocktime.sources.raw_csv import RawCsv

USABLE = "ok"
UNREADABLE = "unreadable"
NO_MEMBER = "no_member"
IGNORED = "ignored"

_READ_BYTES = 2**20
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class CorruptMemberError(Exception):
    """Raised when the CSV member fails decompression or checksum validation while being read."""


class Archive:
    """A downloaded archive. `NAME.zip` is usable if it is intact and contains a member `NAME.csv`.

    All members are validated up front, so a corrupt file never yields partial output. Callers that can roll back
    a partial read may pass `check_first=False`: the CSV member is then decompressed only once, and reading it
    may raise `CorruptMemberError`. `content` is None for files that the user has asked to ignore.
    """

    def __init__(
        self, file_path: str, content: BinaryIO | None, check_first: bool = True
    ):
        self.file_path = file_path
        self.members: list[zipfile.ZipInfo] = []
        self.chosen: zipfile.ZipInfo | None = None
        self._member: BinaryIO = io.BytesIO()
        if content is None:
            self.status = IGNORED
            return
        csv_name = file_path.rpartition("/")[2].replace(".zip", ".csv")
        try:
            archive = zipfile.ZipFile(content)
            csv_member = next(
                (
                    member
                    for member in reversed(archive.infolist())
                    if member.filename == csv_name
                ),
                None,
            )
            for member in archive.infolist():
                if check_first or member is not csv_member:
                    _verify_checksum(archive, member)
            if csv_member:
                self._member = archive.open(csv_member)
        except _CORRUPTION_ERRORS:
            self.status = UNREADABLE
            return
        self.members = archive.infolist()
        self.chosen = csv_member
        self.status = USABLE if csv_member else NO_MEMBER

    def open_csv(self) -> RawCsv:
        """Return a reader for the CSV member, or an empty reader if there is none. Invalid UTF-8 becomes U+FFFD."""
        stream = io.BufferedReader(_MemberReader(self._member), _READ_BYTES)
        return RawCsv(io.TextIOWrapper(stream, "utf-8-sig", "replace", newline="\n"))


def _verify_checksum(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> None:
    with archive.open(member) as stream:
        while stream.read(_READ_BYTES):
            pass


class _MemberReader(io.RawIOBase):
    """Wraps decompression errors in `CorruptMemberError` to distinguish them from parse and write errors."""

    def __init__(self, member: BinaryIO):
        self._member = member

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._member.readinto(buffer)
        except _CORRUPTION_ERRORS as error:
            raise CorruptMemberError(str(error)) from error
