"""Record layouts shared by the flight jobs."""

from pyspark.sql import types as T

# The 55 positional fields of an on-time flight CSV record, in file order.
FLIGHT_FIELDS = [
    "Year", "Quarter", "Month", "DayofMonth", "DayOfWeek", "FlightDate",
    "UniqueCarrier", "AirlineID", "Carrier", "TailNum", "FlightNum",
    "Origin", "OriginCityName", "OriginState", "OriginStateFips", "OriginStateName", "OriginWac",
    "Dest", "DestCityName", "DestState", "DestStateFips", "DestStateName", "DestWac",
    "CRSDepTime", "DepTime", "DepDelay", "DepDelayMinutes", "DepDel15", "DepartureDelayGroups", "DepTimeBlk",
    "TaxiOut", "WheelsOff", "WheelsOn", "TaxiIn",
    "CRSArrTime", "ArrTime", "ArrDelay", "ArrDelayMinutes", "ArrDel15", "ArrivalDelayGroups", "ArrTimeBlk",
    "Cancelled", "CancellationCode", "Diverted",
    "CRSElapsedTime", "ActualElapsedTime", "AirTime", "Flights", "Distance", "DistanceGroup",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

FLIGHT_RECORD_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in FLIGHT_FIELDS])

KEYED_TABLE_SCHEMA = T.StructType(
    [T.StructField("row_key", T.StringType())] + list(FLIGHT_RECORD_SCHEMA.fields)
)
