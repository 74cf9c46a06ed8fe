"""The flight schema and its column positions in the raw download files."""

from typing import NamedTuple

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

FLIGHT_SCHEMA = StructType(
    [
        StructField("flightdate", DateType()),
        StructField("uniquecarrier", StringType()),
        StructField("flightnum", StringType()),
        StructField("origin", StringType()),
        StructField("dest", StringType()),
        StructField("deptime", IntegerType()),
        StructField("depdelay", DoubleType()),
        StructField("arrtime", IntegerType()),
        StructField("arrdelay", DoubleType()),
        StructField("cancelled", DoubleType()),
        StructField("diverted", DoubleType()),
    ]
)
FLIGHT_COLUMNS = tuple(FLIGHT_SCHEMA.names)
FLIGHT_KEY = FLIGHT_COLUMNS[:5]
FLIGHT_OUTCOME = FLIGHT_COLUMNS[5:]


class RawField(NamedTuple):
    """Zero-based position and header name of a flight column in a raw file."""

    position: int
    header: str


# The layout of the raw on-time files, one entry per flight column in schema order.
RAW_LAYOUT = (
    RawField(5, "FlightDate"),
    RawField(6, "UniqueCarrier"),
    RawField(10, "FlightNum"),
    RawField(11, "Origin"),
    RawField(17, "Dest"),
    RawField(24, "DepTime"),
    RawField(25, "DepDelay"),
    RawField(35, "ArrTime"),
    RawField(36, "ArrDelay"),
    RawField(41, "Cancelled"),
    RawField(43, "Diverted"),
)
