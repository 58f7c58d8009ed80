"""Column expressions that extract metadata from the paths of delivered files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIVERY_FORMATS = ("csv", "avro")


def extract_delivery_format(path: Column) -> Column:
    """Return the delivery format by exact extension; null for marker, ``.tmp`` and other files."""
    extension = F.substring_index(path, ".", -1)
    return F.when(path.contains(".") & extension.isin(*DELIVERY_FORMATS), extension)


def extract_batch_number(path: Column, *formats: str) -> Column:
    """Parse the file stem's trailing digits as a bigint: ``userdata11.csv`` gives 11, not 1.

    Returns null if there are no trailing digits, or if the extension isn't one of `formats` (by
    default, any delivery format).
    """
    extensions = "|".join(formats or DELIVERY_FORMATS)
    file_name = F.substring_index(path, "/", -1)
    return F.regexp_extract(file_name, rf"([0-9]++)\.(?:{extensions})\z", 1).try_cast(
        "bigint"
    )


def decode_uri(uri: Column) -> Column:
    """Decode a percent-encoded ``_metadata.file_path``."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(uri)


def parent_folders(path: Column) -> Column:
    """Return all ancestor directories of the path, outermost first."""
    depths = F.sequence(F.lit(1), F.regexp_count(path, F.lit("/")))
    return F.transform(
        depths, lambda n: F.call_function("substring_index", path, F.lit("/"), n)
    )
