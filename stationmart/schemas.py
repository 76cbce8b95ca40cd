"""Schema definitions for the source data and the star schema tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


MEASURE_FIELDS = schema(
    wind_direction=INT,
    wind_speed=INT,
    wind_gust=INT,
    visibility=INT,
    screen_temperature=DOUBLE,
    pressure=INT,
    significant_weather_code=INT,
)
MEASURES = MEASURE_FIELDS.fieldNames()

SITE = "forecast_site_code"
DAY = "observation_date"
HOUR = "observation_time"
TEMPERATURE = "screen_temperature"
SITE_HOUR_FIELDS = schema(
    forecast_site_code=LONG, observation_date=DATE, observation_time=INT
)
SITE_HOUR = SITE_HOUR_FIELDS.fieldNames()

# Source CSV fields, in column order.
CSV_FIELDS = schema(
    schema(forecast_site_code=LONG, observation_time=INT, observation_date=STRING),
    MEASURE_FIELDS,
    site_name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    region=STRING,
    country=STRING,
)
# Source CSV header line.
CSV_HEADER = (
    "ForecastSiteCode,ObservationTime,ObservationDate,WindDirection,WindSpeed,WindGust,Visibility,"
    "ScreenTemperature,Pressure,SignificantWeatherCode,SiteName,Latitude,Longitude,Region,Country"
)
CSV_LINES = schema(line_id=LONG, dt=STRING, file_name=STRING, line_text=STRING)

# Typed but uncleaned reports. `row_id` is unique and increases in file order; `dt` is the batch ID (yyyyMMdd).
OBSERVATIONS = schema(schema(row_id=LONG, dt=STRING), CSV_FIELDS)

HOURLY_READINGS = ArrayType(schema(hour_label=STRING, reading=DOUBLE))

GEO_DIMENSION = schema(region=STRING, country=STRING, location_id=STRING)
SITE_DIMENSION = schema(
    forecast_site_code=LONG,
    site_name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    site_id=STRING,
)
HOURLY_FACT = schema(
    schema(dt=STRING, observation_date=DATE, observation_time=STRING),
    MEASURE_FIELDS,
    fk_location_id=STRING,
    fk_site_id=STRING,
)
DAILY_AGGREGATE = schema(
    fk_location_id=STRING,
    fk_site_id=STRING,
    observation_date=DATE,
    avg_temp=DOUBLE,
    temperature=HOURLY_READINGS,
)
