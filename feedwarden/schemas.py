"""Schemas for the library's result records and input datasets."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_TIMESTAMP = TimestampType()


def _struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def with_types(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of `schema` with the given field types, appending any new fields."""
    return _struct(**{field.name: field.dataType for field in schema} | types)


METRIC_SCHEMA = _struct(
    entity=_STRING, name=_STRING, instance=_STRING, success=_BOOLEAN, value=_DOUBLE
)

VALIDATION_SCHEMA = _struct(
    check_name=_STRING,
    check_level=_STRING,
    check_success=_BOOLEAN,
    constraint_name=_STRING,
    constraint_success=_BOOLEAN,
    constraint_message=_STRING,
    constraint_metric=METRIC_SCHEMA,
)

LEDGER_SCHEMA = _struct(
    location=_STRING,
    checkpoint=_INT,
    datatype=_STRING,
    run_timestamp=_TIMESTAMP,
    validation_type=_STRING,
    new_checkpoint=_INT,
    input_files=ArrayType(_STRING),
    input_num=_INT,
    metrics=ArrayType(METRIC_SCHEMA),
    validation=ArrayType(VALIDATION_SCHEMA),
)

FILE_LEDGER_SCHEMA = _struct(
    location=_STRING,
    file_name=_STRING,
    run_timestamp=_TIMESTAMP,
    metrics=ArrayType(METRIC_SCHEMA),
    validation=ArrayType(VALIDATION_SCHEMA),
)

FEED_SCHEMA = _struct(location=_STRING, datatype=_STRING, validation_type=_STRING)

LISTING_SCHEMA = _struct(
    path=_STRING, location=_STRING, size_bytes=_LONG, modified_at=_TIMESTAMP
)

DELIVERED_USER_SCHEMA = _struct(
    registration_dttm=_STRING,
    id=_LONG,
    first_name=_STRING,
    last_name=_STRING,
    email=_STRING,
    gender=_STRING,
    ip_address=_STRING,
    cc=_LONG,
    country=_STRING,
    birthdate=_STRING,
    salary=_DOUBLE,
    title=_STRING,
    comments=_STRING,
)
USER_COLUMNS = tuple(DELIVERED_USER_SCHEMA.names)
TYPED_USER_SCHEMA = with_types(DELIVERED_USER_SCHEMA, registration_dttm=_TIMESTAMP)
STORED_USER_SCHEMA = with_types(TYPED_USER_SCHEMA, cc=_STRING)

NESTED_USER_SCHEMA = with_types(
    DELIVERED_USER_SCHEMA,
    name=_struct(
        full=_STRING,
        first=_STRING,
        last=_STRING,
        last_letters=MapType(_STRING, _STRING),
        components=ArrayType(_STRING),
        name=_struct(full=_STRING, first=_STRING, last=_STRING),
    ),
)

MOVIE_SCHEMA = _struct(
    creative_type=_STRING,
    director=_STRING,
    distributor=_STRING,
    imdb_rating=_DOUBLE,
    imdb_votes=_LONG,
    mpaa_rating=_STRING,
    major_genre=_STRING,
    production_budget=_LONG,
    release_date=_STRING,
    rotten_tomatoes_rating=_LONG,
    running_time_min=_LONG,
    source=_STRING,
    title=_STRING,
    us_dvd_sales=_LONG,
    us_gross=_LONG,
    worldwide_gross=_LONG,
)

BOOK_SCHEMA = _struct(
    id=_STRING,
    cat=_STRING,
    name=_STRING,
    author=_STRING,
    series_t=_STRING,
    sequence_i=_LONG,
    genre_s=_STRING,
    inStock=_BOOLEAN,
    price=_DOUBLE,
    pages_i=_LONG,
)

COLOR_SCHEMA = _struct(
    category=_STRING,
    code=_struct(hex=_STRING, rgba=ArrayType(_LONG)),
    color=_STRING,
    other=_struct(type=_STRING),
    type=_STRING,
)

# Key columns that identify a delivered record's batch, file and position in the file.
BATCH_KEY = ("location", "batch")
FILE_KEY = ("location", "file_name")
RECORD_KEY = (*FILE_KEY, "record_no")
