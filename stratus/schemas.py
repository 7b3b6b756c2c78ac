"""Schemas of the input tables, the weather payload and the flat observation."""

from pyspark.sql import types as T

SALE_RECORDS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("sale_date", T.StringType()),
    T.StructField("total_amount", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

# The four text fields of a raw sales CSV line, in file order.
SALES_CSV = T.StructType([
    T.StructField("customer_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("sale_date", T.StringType()),
    T.StructField("total_amount", T.StringType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("customer", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("ordered_at", T.TimestampType()),
])

WEATHER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LOCATIONS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("utc_offset_s", T.IntegerType()),
    T.StructField("observes_dst", T.BooleanType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

CORRUPT_FIELD = "_corrupt_record"

# Only the payload fields the observation uses.  Listing just these keeps the JSON parse narrow;
# a value of the wrong JSON type fills the corrupt-record field instead of failing the job.  Text
# is read as a variant, which keeps the JSON type; a string field would take numbers as well.
PAYLOAD = T.StructType([
    T.StructField("name", T.VariantType()),
    T.StructField("timezone", T.IntegerType()),
    T.StructField("dt", T.LongType()),
    T.StructField("visibility", T.LongType()),
    T.StructField("sys", T.StructType([
        T.StructField("country", T.VariantType()),
        T.StructField("sunrise", T.LongType()),
        T.StructField("sunset", T.LongType()),
    ])),
    T.StructField("weather", T.ArrayType(T.VariantType())),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("pressure", T.LongType()),
        T.StructField("humidity", T.LongType()),
    ])),
    T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType())])),
    T.StructField("clouds", T.StructType([T.StructField("all", T.LongType())])),
])

# Field paths of the payload that the observation reads, as JSON member paths.
KNOWN_PAYLOAD_PATHS = [
    "name", "timezone", "dt", "visibility",
    "sys", "sys.country", "sys.sunrise", "sys.sunset",
    "weather", "weather[].main", "weather[].description",
    "main", "main.temp", "main.feels_like", "main.temp_min", "main.temp_max",
    "main.pressure", "main.humidity",
    "wind", "wind.speed",
    "clouds", "clouds.all",
]

# Columns of one flat observation row, in output order.
OBSERVATION_COLUMNS = [
    "response_id", "run_stamp", "city", "country", "weather", "description",
    "temperature_f", "feels_like_f", "min_temp_f", "max_temp_f",
    "pressure", "humidity", "wind_speed", "cloudiness", "visibility",
    "recorded_at", "sunrise", "sunset",
]
