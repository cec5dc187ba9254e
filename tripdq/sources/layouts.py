"""The four trip layouts: how to recognise them, their time columns and their published schema.

A batch arrives as a flat Parquet table without a declared key. Its layout is recognised from
marker column names alone, tested in a fixed order with exact, case-sensitive names; the first
hit wins. The order matters because the high-volume for-hire layout also carries
``pickup_datetime``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Published (declared) column lists of the four trip tables, in declared order. Trip times are
# wall-clock values, so they are declared TIMESTAMP_NTZ.
YELLOW_DDL = (
    "VendorID INT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
    "passenger_count DOUBLE, trip_distance DOUBLE, RatecodeID INT, store_and_fwd_flag STRING, "
    "PULocationID INT, DOLocationID INT, payment_type INT, fare_amount DOUBLE, extra DOUBLE, "
    "mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, improvement_surcharge DOUBLE, "
    "total_amount DOUBLE, congestion_surcharge DOUBLE, Airport_fee DOUBLE"
)
GREEN_DDL = (
    "VendorID INT, lpep_pickup_datetime TIMESTAMP_NTZ, lpep_dropoff_datetime TIMESTAMP_NTZ, "
    "store_and_fwd_flag STRING, RatecodeID INT, PULocationID INT, DOLocationID INT, "
    "passenger_count DOUBLE, trip_distance DOUBLE, fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE, "
    "tip_amount DOUBLE, tolls_amount DOUBLE, ehail_fee DOUBLE, improvement_surcharge DOUBLE, "
    "total_amount DOUBLE, payment_type INT, trip_type INT, congestion_surcharge DOUBLE"
)
FHVH_DDL = (
    "hvfhs_license_num STRING, dispatching_base_num STRING, originating_base_num STRING, "
    "request_datetime TIMESTAMP_NTZ, on_scene_datetime TIMESTAMP_NTZ, pickup_datetime TIMESTAMP_NTZ, "
    "dropoff_datetime TIMESTAMP_NTZ, PULocationID INT, DOLocationID INT, trip_miles DOUBLE, "
    "trip_time INT, base_passenger_fare DOUBLE, tolls DOUBLE, bcf DOUBLE, sales_tax DOUBLE, "
    "congestion_surcharge DOUBLE, airport_fee DOUBLE, tips DOUBLE, driver_pay DOUBLE, "
    "shared_request_flag STRING, shared_match_flag STRING, access_a_ride_flag STRING, "
    "wav_request_flag STRING, wav_match_flag STRING"
)
FHV_DDL = (
    "dispatching_base_num STRING, pickup_datetime TIMESTAMP_NTZ, dropOff_datetime TIMESTAMP_NTZ, "
    "PUlocationID INT, DOlocationID INT, SR_Flag STRING, Affiliated_base_number STRING"
)

# Default values that the taxi layouts put in place of NULL (and NaN in doubles).
TAXI_DEFAULTS = {
    "passenger_count": 0.0,
    "trip_distance": 0.0,
    "RatecodeID": 1,
    "fare_amount": 0.0,
    "extra": 0.0,
    "mta_tax": 0.0,
    "tip_amount": 0.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.0,
    "total_amount": 0.0,
    "congestion_surcharge": 0.0,
    "store_and_fwd_flag": "N",
    "PULocationID": 0,
    "DOLocationID": 0,
    "payment_type": 1,
}
YELLOW_DEFAULTS = {**TAXI_DEFAULTS, "Airport_fee": 0.0}

# Partition columns every published trip table carries.
DATE_KEYS = ("year", "month", "day")


@dataclass(frozen=True)
class Layout:
    """One trip layout and the cleaning it receives.

    ``defaults`` is None for layouts that are not filled; ``floor_columns``, ``fare_column`` and
    ``with_duration`` are empty or False for layouts that only get date keys.
    """

    name: str
    marker: str
    pickup: str
    dropoff: str
    declared_ddl: str
    defaults: dict | None = None
    floor_columns: tuple[str, ...] = ()
    fare_column: str | None = None
    fare_range: tuple[float, float] = (0.0, 500000.0)
    with_duration: bool = False
    extra_time_columns: tuple[str, ...] = field(default=())

    @property
    def table(self) -> str:
        """Default name of the published table."""
        return f"{self.name}_tripdata"

    @property
    def declared_schema(self) -> StructType:
        return StructType.fromDDL(self.declared_ddl)


YELLOW = Layout(
    "yellow", "tpep_pickup_datetime", "tpep_pickup_datetime", "tpep_dropoff_datetime",
    YELLOW_DDL, YELLOW_DEFAULTS, ("fare_amount", "total_amount"), "fare_amount",
    with_duration=True,
)
GREEN = Layout(
    "green", "lpep_pickup_datetime", "lpep_pickup_datetime", "lpep_dropoff_datetime",
    GREEN_DDL, TAXI_DEFAULTS, ("fare_amount", "total_amount"), "fare_amount",
    with_duration=True,
)
FHVH = Layout(
    "fhvh", "hvfhs_license_num", "pickup_datetime", "dropoff_datetime", FHVH_DDL,
    extra_time_columns=("request_datetime", "on_scene_datetime"),
)
FHV = Layout("fhv", "pickup_datetime", "pickup_datetime", "dropOff_datetime", FHV_DDL)

# Detection order: the first layout whose marker is a column name wins.
LAYOUTS: tuple[Layout, ...] = (YELLOW, GREEN, FHVH, FHV)
LAYOUTS_BY_NAME = {layout.name: layout for layout in LAYOUTS}


def layout_for_columns(columns: list[str]) -> Layout:
    """Pick the layout from column names; raise ``ValueError`` if no marker is present."""
    present = set(columns)
    for layout in LAYOUTS:
        if layout.marker in present:
            return layout
    raise ValueError(f"unknown trip layout: none of the marker columns is in {sorted(present)}")


def detect_layout(df: DataFrame) -> Layout:
    """Recognise a batch's layout from its schema. Looks at names only, never at rows."""
    return layout_for_columns(df.columns)


def layout_named(name: str) -> Layout:
    try:
        return LAYOUTS_BY_NAME[name]
    except KeyError:
        raise ValueError(f"unknown layout {name!r}; expected one of {sorted(LAYOUTS_BY_NAME)}")
