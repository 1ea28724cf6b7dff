"""Declared table schemas.

The bronze schema is the export's declared column list, bound to fields by
position. Silver keeps the order and replaces four columns with parsed values.
"""

from pyspark.sql import types as T

# Declared bronze columns, in export order, with their types.
BRONZE_COLUMNS = [
    ("legId", "string"),
    ("searchDate", "string"),
    ("flightDate", "string"),
    ("startingAirport", "string"),
    ("destinationAirport", "string"),
    ("fareBasisCode", "string"),
    ("travelDuration", "string"),
    ("elapsedDays", "int"),
    ("isBasicEconomy", "boolean"),
    ("isRefundable", "boolean"),
    ("isNonStop", "boolean"),
    ("baseFare", "float"),
    ("totalFare", "float"),
    ("seatsRemaining", "int"),
    ("totalTravelDistance", "int"),
    ("segmentsDepartureTimeEpochSeconds", "bigint"),
    ("segmentsDepartureTimeRaw", "string"),
    ("segmentsArrivalTimeEpochSeconds", "bigint"),
    ("segmentsArrivalTimeRaw", "string"),
    ("segmentsArrivalAirportCode", "string"),
    ("segmentsDepartureAirportCode", "string"),
    ("segmentsAirlineName", "string"),
    ("segmentsAirlineCode", "string"),
    ("segmentsEquipmentDescription", "string"),
    ("segmentsDurationInSeconds", "int"),
    ("segmentsDistance", "int"),
    ("segmentsCabinCode", "string"),
]

BRONZE_NAMES = [name for name, _ in BRONZE_COLUMNS]

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
}


def struct_of(columns):
    """StructType of (name, type name) pairs; every column nullable."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


BRONZE_SCHEMA = struct_of(BRONZE_COLUMNS)

# Silver renames and retypes four bronze columns; the rest pass through.
SILVER_REPLACED = {
    "searchDate": ("search_date", "date"),
    "flightDate": ("flight_date", "date"),
    "segmentsDepartureTimeEpochSeconds": ("departure_time", "string"),
    "segmentsArrivalTimeEpochSeconds": ("arrival_time", "string"),
}

SILVER_COLUMNS = [SILVER_REPLACED.get(n, (n, t)) for n, t in BRONZE_COLUMNS]
SILVER_SCHEMA = struct_of(SILVER_COLUMNS)

GOLD_AIRLINE_COLUMNS = [
    ("airline_code", "string"),
    ("airline_name", "string"),
    ("avg_price", "double"),
    ("flight_count", "bigint"),
]
GOLD_ROUTES_COLUMNS = [
    ("starting_airport", "string"),
    ("destination_airport", "string"),
    ("frequency", "bigint"),
]
GOLD_MONTH_COLUMNS = [
    ("month", "int"),
    ("min_price", "double"),
    ("max_price", "double"),
    ("avg_price", "double"),
    ("median_price", "double"),
    ("flight_count", "bigint"),
]


def type_name(data_type):
    """Short SQL name of a Spark type: string, int, bigint, float, ..."""
    return data_type.simpleString()
