"""Run SQL over temporary views and generate records to smoke test a cluster and its storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.text import key_value_label
from feedwarden.operators.joins import union_labeled
from feedwarden.sources.tables import StoredTable


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each of `tables` as a temporary view named after its keyword, then run `query`."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def generate_records(spark: SparkSession, num_records: int) -> DataFrame:
    """Generate records in parallel, with keys 1 to `num_records` and values ``val_<key>``."""
    return spark.range(1, num_records + 1).selectExpr(
        "id AS record_key", "'val_' || id AS record_value"
    )


def query_and_store(records: DataFrame, folder: str) -> DataFrame:
    """Query records with SQL and the DataFrame API, write them as Parquet and query the copy.

    Overwrites any table in `folder`. Returns the results of all steps, labeled by ``step``. The
    temporary views ``records`` and ``stored_records`` remain registered.
    """
    spark = records.sparkSession
    table = StoredTable(spark, folder)
    table.replace(records)
    stored_df = table.read()
    key = F.col("record_key")
    value = F.col("record_value")
    results = {
        "all": run_sql(
            spark, "SELECT record_key, record_value FROM records", records=records
        ),
        "count": spark.sql("SELECT count(*) AS record_key FROM records"),
        "formatted": spark.sql("SELECT * FROM records WHERE record_key < 10").select(
            key_value_label(key, value).alias("record_value")
        ),
        "filtered": records.filter(key == 1).orderBy(value).select(key),
        "alias": stored_df.filter(key == 1).select(value),
        "stored": run_sql(spark, "TABLE stored_records", stored_records=stored_df),
    }
    output_schema = records.schema.toNullable()
    return union_labeled(
        {step: df.to(output_schema) for step, df in results.items()}, "step"
    )
