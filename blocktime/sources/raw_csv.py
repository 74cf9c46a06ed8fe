"""Parse an archive member's CSV text in blocks with Arrow. Only malformed records are converted to Python objects."""

import csv
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import dropwhile
from typing import TextIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv

BLOCK_CHARS = 8 * 2**20

_MAX_FIELD_CHARS = 2**31 - 1

# Arrow and the csv module both treat a lone CR as a record terminator. During parsing it is escaped as a private-use
# character followed by "r", and a literal occurrence of that character is escaped by appending "e".
_ESCAPE = "\ue000"
_ESCAPED = {_ESCAPE + "r": "\r", _ESCAPE + "e": _ESCAPE}
_LONE_CR = re.compile(r"\r(?!\n)")
_NEEDS_QUOTES = r'[,"\r\n]|^[\t-\r\x{85}\pZ]'


@dataclass(frozen=True)
class RecordBlock:
    """A block of consecutive records. Record numbers start at 1 after the header.

    `picked` holds the selected fields of the well-formed records, and `numbers` holds their record numbers.
    `irregular` maps record number to all fields for records that lack a selected field or whose field count
    differs from the header's.
    """

    numbers: np.ndarray
    picked: pa.Table
    irregular: dict[int, list[str]]

    def as_csv(self, column_indices: Sequence[int]) -> bytes:
        """Serialize the selected fields as minimally quoted CSV in record order, skipping records that lack any."""
        columns = self.picked.columns
        if ragged_records := {
            record_no: fields
            for record_no, fields in self.irregular.items()
            if len(fields) > max(column_indices)
        }:
            sort_indices = np.argsort(
                np.concatenate([self.numbers, list(ragged_records)])
            )
            ragged_columns = (
                pa.array([fields[index] for fields in ragged_records.values()])
                for index in column_indices
            )
            columns = [
                pa.chunked_array([*column.chunks, ragged_column]).take(sort_indices)
                for column, ragged_column in zip(columns, ragged_columns)
            ]
        lines = pc.binary_join_element_wise(*map(_quote_if_needed, columns), ",").cast(
            pa.binary()
        )
        return b"\n".join([*lines.to_numpy(), b""])


class RawCsv:
    """Reader for CSV with a header, over a text stream that splits lines on LF only.

    Records end in LF or CRLF. Quoted fields may contain line breaks, and blank lines are skipped.
    """

    def __init__(self, text: TextIO):
        csv.field_size_limit(_MAX_FIELD_CHARS)
        self.header = _parse_first_record(
            dropwhile(_is_blank, map(_escape, iter(text.readline, "")))
        )
        self.records_read = 0
        self._text = text

    def blocks(
        self, column_indices: Sequence[int], block_chars: int = BLOCK_CHARS
    ) -> Iterator[RecordBlock]:
        """Yield all records, projected to `column_indices`, in blocks of about `block_chars` characters."""
        while block := self._read_lines(block_chars):
            # Append a blank sentinel line. If it is not parsed as its own row, the block ends inside a quoted field.
            read_size = 1
            while (
                parsed := self._parse(
                    block + "\n \n", column_indices, needs_blank_end=True
                )
            ) is None:
                next_chunk = self._read_lines(read_size)
                if not next_chunk:
                    parsed = self._parse(block + '"\n', column_indices)
                    break
                block = block + next_chunk
                read_size = 2 * len(next_chunk)
            self.records_read += len(parsed.numbers) + len(parsed.irregular)
            yield parsed

    def _read_lines(self, min_chars: int) -> str:
        return _escape(self._text.read(min_chars - 1) + self._text.readline())

    def _parse(
        self, block: str, column_indices: Sequence[int], needs_blank_end: bool = False
    ) -> RecordBlock | None:
        num_columns = max(len(self.header), max(column_indices) + 1)
        header_is_short = num_columns > len(self.header)
        table, invalid_rows = _split_by_width(
            block,
            num_columns,
            range(num_columns) if header_is_short else column_indices,
        )
        is_record, in_table = np.ones((2, len(table) + len(invalid_rows)), bool)
        for row_index, text in invalid_rows.items():
            is_record[row_index], in_table[row_index] = not _is_blank(text), False
        if needs_blank_end and is_record[-1]:
            return None

        if _ESCAPE in block:
            for escaped, unescaped in _ESCAPED.items():
                table = pa.table(
                    [
                        pc.replace_substring(column, escaped, unescaped)
                        for column in table
                    ],
                    table.column_names,
                )
        record_numbers = self.records_read + np.cumsum(is_record)
        irregular = {
            int(record_numbers[row_index]): _parse_first_record([text])
            for row_index, text in invalid_rows.items()
            if is_record[row_index]
        }
        if header_is_short:
            irregular |= zip(
                record_numbers[in_table].tolist(),
                map(list, zip(*table.to_pydict().values())),
            )
            return RecordBlock(
                record_numbers[:0], table.select(column_indices)[:0], irregular
            )
        return RecordBlock(record_numbers[in_table], table, irregular)


def _escape(lines: str) -> str:
    return _LONE_CR.sub(_ESCAPE + "r", lines.replace(_ESCAPE, _ESCAPE + "e"))


def _parse_first_record(escaped_lines: Iterable[str]) -> list[str]:
    fields = next(csv.reader(escaped_lines), [])
    for escaped, unescaped in _ESCAPED.items():
        fields = [field.replace(escaped, unescaped) for field in fields]
    return fields


def _quote_if_needed(texts: pa.ChunkedArray) -> pa.ChunkedArray:
    needs_quotes = pc.match_substring_regex(texts, _NEEDS_QUOTES)
    if not pc.any(needs_quotes).as_py():
        return texts
    return pc.if_else(
        needs_quotes,
        pc.binary_join_element_wise(
            '"', pc.replace_substring(texts, '"', '""'), '"', ""
        ),
        texts,
    )


def _is_blank(line: str) -> bool:
    return not line.strip(" \r\n")


def _split_by_width(
    block: str, num_columns: int, column_indices: Sequence[int]
) -> tuple[pa.Table, dict[int, str]]:
    """Return the selected columns of rows with `num_columns` fields, and the raw text of other rows by row index."""
    invalid_rows: dict[int, str] = {}

    def collect_invalid_row(row: arrow_csv.InvalidRow) -> str:
        invalid_rows[row.number - 1] = row.text
        return "skip"

    # Prepend an empty line so Arrow does not treat the block's first character as a byte order mark.
    content = b"\n" + block.encode()
    selected_columns = list(map(str, column_indices))
    table = arrow_csv.read_csv(
        pa.BufferReader(content),
        arrow_csv.ReadOptions(
            column_names=list(map(str, range(num_columns))),
            block_size=len(content),
            use_threads=False,
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=collect_invalid_row
        ),
        arrow_csv.ConvertOptions(
            include_columns=selected_columns,
            column_types=dict.fromkeys(selected_columns, pa.string()),
        ),
    )
    return table, invalid_rows
