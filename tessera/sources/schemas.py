"""Declared schemas of the six exports the jobs read."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STOCK_BARS = _schema(
    ("ticker", StringType()),
    ("Date", DateType()),
    ("Open", DoubleType()),
    ("High", DoubleType()),
    ("Low", DoubleType()),
    ("Close", DoubleType()),
    ("Volume", LongType()),
    ("AdjClose", DoubleType()),
    ("loaded_at", TimestampNTZType()),
)

FLOWER_SAMPLES = _schema(
    ("sample_id", LongType()),
    ("sepalLength", DoubleType()),
    ("sepalWidth", DoubleType()),
    ("petalLength", DoubleType()),
    ("petalWidth", DoubleType()),
    ("species", StringType()),
)

BANK_CONTACTS = _schema(
    ("contact_id", LongType()),
    ("client_id", LongType()),
    ("age", IntegerType()),
    ("job", StringType()),
    ("marital", StringType()),
    ("education", StringType()),
    ("in_default", StringType()),
    ("balance", LongType()),
    ("housing", StringType()),
    ("loan", StringType()),
    ("contact", StringType()),
    ("day", IntegerType()),
    ("month", StringType()),
    ("duration", IntegerType()),
    ("campaign", IntegerType()),
    ("pdays", IntegerType()),
    ("previous", IntegerType()),
    ("poutcome", StringType()),
    ("y", StringType()),
    ("contact_ts", TimestampNTZType()),
    ("recorded_at", TimestampNTZType()),
    ("notes", StringType()),
)

WHOLESALE_SPEND = _schema(
    ("customer_id", LongType()),
    ("Channel", IntegerType()),
    ("Region", IntegerType()),
    ("Fresh", IntegerType()),
    ("Milk", IntegerType()),
    ("Grocery", IntegerType()),
    ("Frozen", IntegerType()),
    ("Detergents_Paper", IntegerType()),
    ("Delicassen", IntegerType()),
)

NUMBER_LISTS = _schema(
    ("list_id", LongType()),
    ("value", LongType()),
    ("first_list", ArrayType(IntegerType())),
    ("second_list", ArrayType(IntegerType())),
    ("probe_a", IntegerType()),
    ("probe_b", IntegerType()),
    ("probe_c", IntegerType()),
    ("word", StringType()),
)
