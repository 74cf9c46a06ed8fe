"""Builders for small test datasets. All records, including the corrupt ones, are synthetic."""

import csv
import datetime
import io
import random
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from blocktime.schema import FLIGHT_COLUMNS, RAW_LAYOUT

TEXT = pa.string()
WHOLE = pa.int32()
LONG = pa.int64()
NUMBER = pa.float64()
DAY = pa.date32()
TIMESTAMP = pa.timestamp("us", "UTC")
FLIGHT_TYPES = (
    DAY,
    TEXT,
    TEXT,
    TEXT,
    TEXT,
    WHOLE,
    NUMBER,
    WHOLE,
    NUMBER,
    NUMBER,
    NUMBER,
)
SCHEMAS = {
    "flights": {
        "record_id": LONG,
        **dict(zip(FLIGHT_COLUMNS, FLIGHT_TYPES)),
        "received_at": TIMESTAMP,
    },
    "flight_lines": {"file_name": TEXT, "line_no": LONG, "line_text": TEXT},
    "flight_archives": {
        "file_path": TEXT,
        "modified_at": TIMESTAMP,
        "content": pa.binary(),
    },
    "ranking_lookups": {
        "lookup_id": LONG,
        "ranking": TEXT,
        "origin": TEXT,
        "dest": TEXT,
        "max_rows": WHOLE,
    },
    "trip_requests": {
        "request_id": LONG,
        "origin": TEXT,
        "stopover": TEXT,
        "dest": TEXT,
        "start_date": DAY,
    },
    "airports": {
        "airport_code": TEXT,
        "airport_name": TEXT,
        "state_code": TEXT,
        "utc_offset_minutes": WHOLE,
    },
    "carriers": {"carrier_code": TEXT, "carrier_name": TEXT},
}
RAW_WIDTH = 48

# Twelve lines covering leading zeros, midnight, both flags, a null flag, a null delay, malformed values and tied means.
GOLDEN_LINES = """\
2008-01-03,WN,335,CMI,ORD,0757,-3.00,0957,-14.00,0.00,0.00
2008-01-03,WN,336,CMI,ORD,0800,5.00,1000,4.00,0.00,0.00
2008-01-04,AA,100,CMI,ORD,2400,1.00,0010,-5.00,0.00,0.00
2008-01-05,DL,200,CMI,DFW,0900,7.00,1000,9.00,0.00,0.00
2008-01-05,DL,201,CMI,ORD,,,,,1.00,0.00
2008-01-06,UA,300,LAX,PHX,0900,12.00,,,0.00,1.00
2008-01-06,UA,301,LAX,PHX,0900,2.00,1010,3.00,0.00,0.00
2008-01-07,ZZ,400,JFK,SFO,0900,6.00,1010,,0.00,0.00
2008-01-07,B6,401,JFK,SFO,0900,8.00,1010,20.00,0.00,0.00
2008-01-08,AA,500,ORD,CMI,0900,5.00,1000,7.00,,0.00
bad-date,AA,600,,ORD,xx,5.00,1000,6.00,0.00,0.00
2008-01-09,AA,700,ORD
""".splitlines()


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def parse_utc_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def make_flight(record_id: int, **overrides) -> dict:
    """Build a completed, on-time flight record with optional column overrides."""
    defaults = (
        day("2024-03-05"),
        "AA",
        "1",
        "LAX",
        "SFO",
        900,
        0.0,
        1030,
        0.0,
        0.0,
        0.0,
    )
    return {
        "record_id": record_id,
        **dict(zip(FLIGHT_COLUMNS, defaults)),
        "received_at": parse_utc_timestamp("2024-03-06"),
    } | overrides


def make_arrow_table(name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    columns = SCHEMAS[name]
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, pa.schema(columns))


def make_dataframe(spark, name: str, rows: Iterable[Mapping | Sequence]):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_dataset(folder: Path, **tables: Iterable) -> str:
    """Write the given tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, contents: Mapping[str, bytes | str]) -> str:
    for name, content in contents.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def to_csv_text(records: Iterable[Sequence], line_end: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    return buffer.getvalue()


def raw_record(flight_fields: Sequence[str], width: int = RAW_WIDTH) -> list[str]:
    """Build a raw record with the eleven flight fields in position and filler values that contain commas."""
    fields = [f"Town {n}, ST" for n in range(max(width, RAW_WIDTH))]
    for raw_field, value in zip(RAW_LAYOUT, flight_fields, strict=True):
        fields[raw_field.position] = value
    return fields[:width]


RAW_HEADER = raw_record([field.header for field in RAW_LAYOUT])


def make_raw_csv(lines: Iterable[str], line_end: str = "\n") -> str:
    """Build the raw CSV text of an archive member from eleven-column lines, padding any short ones."""
    padded = ((fields + [""] * 11)[:11] for fields in csv.reader(lines))
    return to_csv_text([RAW_HEADER, *map(raw_record, padded)], line_end)


def make_zip(
    *members: tuple[str, bytes | str], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def make_edge_case_files() -> dict[str, bytes]:
    """Build download files covering every kind of corruption, keyed by relative path."""
    golden = make_raw_csv(GOLDEN_LINES)
    fields = GOLDEN_LINES[0].split(",")
    edge_fields = [
        "2008-02-01",
        ' "Q"',
        "1\r\n2\r3",
        "LAX ",
        "É,\\",
        "",
        "1.50",
        "",
        "x" * 200_000,
        "0",
        "0",
    ]
    ragged = to_csv_text(
        [
            RAW_HEADER,
            raw_record(fields, 43),
            [],
            raw_record(fields, 44),
            ["   "],
            raw_record(fields, 51),
        ]
    )
    ragged += '""\n' + to_csv_text(
        [raw_record(edge_fields), raw_record([""] * 11)], "\r\n"
    )
    uncompressed_zip = make_zip(
        ("bad sum.csv", golden), ("note.txt", "intact note"), method=zipfile.ZIP_STORED
    )
    return {
        "2008/golden.zip": make_zip(
            ("readme.html", "<p>"), ("golden.csv", golden), ("../escape.txt", "x")
        ),
        "2008-resent/golden.zip": make_zip(
            ("golden.csv", make_raw_csv([*GOLDEN_LINES[2:], GOLDEN_LINES[2]], "\r\n"))
        ),
        "2008/by hand/100%25+uneven.zip": make_zip(("100%25+uneven.csv", ragged)),
        "2008/bom.zip": make_zip(
            ("bom.csv", b"\xef\xbb\xbf" + golden.encode().replace(b"WN", b"W\xff"))
        ),
        "2008/shifted.zip": make_zip(
            ("shifted.csv", "".join(f"0,{line}" for line in golden.splitlines(True)))
        ),
        "a.zip.zip": make_zip(
            ("a.csv.csv", make_raw_csv(GOLDEN_LINES[:1])), ("/etc/motd", "x")
        ),
        "header only.zip": make_zip(("header only.csv", make_raw_csv([]).lower())),
        "hollow.zip": make_zip(("hollow.csv", "")),
        "nested.zip": make_zip(("export/", ""), ("export/nested.csv", golden)),
        "upper.ZIP": make_zip(("upper.csv", golden)),
        "bad sum.zip": uncompressed_zip.replace(b"intact note", b"broken note"),
        "cut.zip": make_zip(("cut.csv", golden))[:-30],
        "empty file.zip": b"",
        "notes.txt": b"not an archive",
    }


def make_edge_case_flights(count: int = 4000, seed: int = 7) -> list[dict]:
    """Generate flights with low-cardinality codes, dates and times, so ties and connections are frequent."""
    rng = random.Random(seed)
    days = [
        day("2022-12-30"),
        day("2024-02-29"),
        day("2024-07-01"),
        day("2024-09-29"),
        day("2024-12-02"),
    ]
    days += [
        day("2023-12-28") + datetime.timedelta(n)
        for n in (0, 1, 2, 3, 4, 5, 6, 10, 34, 35)
    ]
    airports = (
        ["LAX"] * 6
        + ["SFO"] * 4
        + ["ORD", "IAH", "CMI"] * 2
        + ["lax", " SFO", "ORD\xa0", "", "É/:%", "other"]
    )

    def pick_or_null(*values):
        return None if rng.random() < 0.03 else rng.choice(values)

    def random_hhmm():
        return pick_or_null(
            *[rng.randrange(24) * 100 + rng.choice([0, 15, 30, 45, 59])] * 20,
            0,
            2400,
            2401,
            1260,
            -5,
        )

    def random_delay():
        return pick_or_null(
            *map(
                float,
                [-15, -1, 0, 0, 0, 0, 14, 15, 15, 30, 45, 60] * 4 + [721, 1440, -1440],
            )
        )

    rows = []
    for n in range(count):
        date = pick_or_null(*days)
        midnight = datetime.datetime.combine(
            date or days[0], datetime.time(), datetime.UTC
        )
        row = make_flight(
            (n * 7919 % count - 100) * 2**15,
            flightdate=date,
            uniquecarrier=pick_or_null(
                "AA", "AA", "AA", "BB", "BB", "bb", "C (1)", "\U0001d400", "Ａ"
            ),
            flightnum=pick_or_null(
                "1", "1", "1", "01", "2", 'a,"b"', "  3", "4\n5", ""
            ),
            origin=pick_or_null(*airports),
            dest=pick_or_null(*airports),
            deptime=random_hhmm(),
            depdelay=random_delay(),
            arrtime=random_hhmm(),
            arrdelay=random_delay(),
            cancelled=pick_or_null(*[0.0] * 12, 1.0, 1.0, 2.0),
            diverted=pick_or_null(*[0.0] * 14, 1.0, 2.0),
            received_at=midnight
            + datetime.timedelta(rng.choice([1, 1, 7, 8, 11, 40]), rng.choice([0, -1])),
        )
        if rows and rng.random() < 0.15:
            original, changed_columns = rng.choice(rows), rng.choice(
                [["record_id"], ["record_id", "arrdelay"]]
            )
            row = original | {name: row[name] for name in changed_columns}
        rows.append(row)
    delay_days = [
        day("2023-12-28"),
        day("2024-01-03"),
        day("2024-02-01"),
        day("2024-07-01"),
    ]
    return rows + [
        make_flight(
            2**50 + n, flightdate=delay_days[n % 4], flightnum="9", arrdelay=15.0
        )
        for n in range(40)
    ]


def make_edge_case_lines(flights: Sequence[dict]) -> list[str]:
    csv_text = to_csv_text(
        [
            [row[name] for name in FLIGHT_COLUMNS]
            for row in flights
            if row["flightnum"] != "4\n5"
        ]
    )
    return [
        *GOLDEN_LINES,
        *csv_text.split("\n"),
        "   ",
        "# transfer resumed",
        ",,,,,,,,,,",
        '"","","","","","","","","","",""',
        "FlightDate,UniqueCarrier,FlightNum,Origin,Dest,DepTime,DepDelay,ArrTime,ArrDelay,Cancelled,Diverted",
        '"2024-01-01","A""A",X"9," LAX","S,O","0757","-3",99999999999,5d,"0",0.0,',
        "2023-02-30,A\\,1,LAX,SFO,7:45,12 min,1.5,--,N,0,extra," + "x" * 50_000,
        "2024,AA,1,LAX,SFO,1,0x10,1,1f,0,0",
        "2024-01-01T10:00,AA,1,LAX,SFO,-1,.5,2519,5.,0,0",
    ]


def write_edge_case_dataset(folder: Path) -> str:
    flights = make_edge_case_flights()
    rng = random.Random(11)
    codes = ["LAX", "SFO", "ORD", "IAH", "lax", "", "É/:%", "other", "XXX", None]
    rankings = [
        "top10airlinesfromx",
        "top10airportsfromx",
        "top10airlinesbyxy",
        "TOP10AIRLINESBYXY",
        None,
    ]
    max_rows = [None, -1, 0, 2, 99]
    lookups = [
        (n, rng.choice(rankings), *rng.choices(codes, k=2), rng.choice(max_rows))
        for n in range(400)
    ]
    weights = [9, 9, 3, 3, 1, 1, 1, 1, 1, 1]
    trips = [
        (n, *rng.choices(codes, weights, k=3), flights[n]["flightdate"])
        for n in range(400)
    ]
    downloads = make_edge_case_files() | {
        "_held/_x.zip": make_zip(("_x.csv", make_raw_csv(GOLDEN_LINES)))
    }
    airports = [
        ("LAX", "A", "CA", -480),
        ("SFO", "B", "CA", -480),
        ("ORD", "C", "IL", None),
        ("IAH", "D", None, 345),
    ]
    return write_dataset(
        folder,
        flights=flights,
        flight_lines=[
            (f"part{n % 3}.csv", n // 3 + 1, line)
            for n, line in enumerate(make_edge_case_lines(flights))
        ],
        flight_archives=[
            (
                path,
                parse_utc_timestamp("2023-12-30") + datetime.timedelta(n // 2),
                content,
            )
            for n, (path, content) in enumerate(downloads.items())
        ],
        ranking_lookups=lookups + lookups[:50],
        trip_requests=trips + trips[:50],
        airports=airports,
        carriers=[("AA", "Alpha"), ("BB", None), ("C (1)", "Alpha"), ("NN", "Never")],
    )
