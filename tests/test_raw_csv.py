"""Compare the block parser with Python's CSV reader on synthetic, malformed input."""

import csv
import io
import re

from hypothesis import example, given, settings
from hypothesis import strategies as st

from blocktime.sources.raw_csv import RawCsv

COLUMN_POSITIONS = [2, 0]
RECORDS = ["a,b,c\n", "a,b,c\r\n", '"x\ny",,"z"\n']
CSV_FRAGMENTS = [
    *RECORDS,
    ",",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\r",
    " ",
    "é",
    "\ufeff",
    "\0",
    "\\",
    "\ue000",
    "r",
    "e",
]


def parse_records_line_by_line(text: str) -> list[list[str]]:
    """Parse records with csv.reader, skipping blank lines.

    A CR not followed by an LF is data, so it is replaced with a placeholder during parsing.
    """
    lines = io.StringIO(re.sub(r"\r(?!\n)", "~", text), newline="").readlines()
    reader, records, start = csv.reader(lines), [], 0
    for fields in reader:
        if "".join(lines[start : reader.line_num]).strip(" \r\n"):
            records.append([field.replace("~", "\r") for field in fields])
        start = reader.line_num
    return records


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=40).map("".join),
    st.sampled_from([1, 2, 7, 1000]),
)
@example("a,b,c\n" + "a,b,c\n\nshort\n \n" * 60_000, 10**7)
def test_block_parser_matches_csv_reader_for_any_block_size(text, block_chars):
    header, *records = parse_records_line_by_line(text) or [[]]
    parser, projected, irregular = RawCsv(io.StringIO(text, newline="\n")), {}, {}
    for block in parser.blocks(COLUMN_POSITIONS, block_chars):
        projected |= zip(
            block.numbers.tolist(), zip(*block.picked.to_pydict().values()), strict=True
        )
        irregular |= block.irregular

    records_by_number = dict(enumerate(records, 1))
    assert (parser.header, parser.records_read) == (header, len(records))
    assert irregular == {
        n: fields
        for n, fields in records_by_number.items()
        if not len(fields) == len(header) >= 3
    }
    assert projected == {
        n: (fields[2], fields[0])
        for n, fields in records_by_number.items()
        if n not in irregular
    }
