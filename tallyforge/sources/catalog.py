"""Catalog tables, bucketed so that joins on the bucket key avoid a shuffle.

These are external tables stored in a report, so a new load does not affect readers of the previous
one, and repointing a table deletes no files. Any catalog works. The in-memory catalog needs no
metastore but loses its entries when the session ends; `register_tables` restores them.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.sql import quoted
from tallyforge.operators.sizing import estimate_input_splits
from tallyforge.sources.workspace import glob_paths, read_text, write_text

# Spark readers ignore files whose names start with an underscore.
_DDL_FILE = "_definition.sql"
_MAX_BUCKETS = 1 << 16


def choose_bucket_count(largest_df: DataFrame) -> int:
    """Return a power of two with at least one bucket per core and per input split, up to a cap."""
    min_buckets = max(
        largest_df.sparkSession.sparkContext.defaultParallelism,
        estimate_input_splits(largest_df),
    )
    return min(1 << (min_buckets - 1).bit_length(), _MAX_BUCKETS)


def write_bucketed(
    rows: DataFrame, path: str, key: Sequence[str], buckets: int
) -> None:
    """Write a new Parquet table bucketed and sorted by `key`.

    Tables with the same key and bucket count join without a shuffle. A join reads each bucket in
    one task, so choose an evenly distributed key, such as an ID, to avoid skew.
    """
    spark = rows.sparkSession
    staging_table = f"staging_{uuid.uuid4().hex}"
    writer = (
        rows.hint("rebalance", buckets, *key).write.bucketBy(buckets, *key).sortBy(*key)
    )
    writer.saveAsTable(staging_table, format="parquet", path=path)
    spark.sql(f"DROP TABLE {staging_table}")
    column_defs = ", ".join(f"{quoted(name)} {dtype}" for name, dtype in rows.dtypes)
    bucket_cols = ", ".join(map(quoted, key))
    layout = f"USING parquet CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {buckets} BUCKETS"
    write_text(spark, f"{path}/{_DDL_FILE}", f"({column_defs}) {layout}")


def register_tables(
    spark: SparkSession, base_dir: str, database: str = "default"
) -> list[str]:
    """Register each bucketed table in `base_dir` under its directory name and return the names.

    Existing external tables are replaced. Dropping a managed table would delete its data, so a
    name conflict with one raises ValueError before the catalog is modified.
    """
    paths = [
        path.rpartition("/")[0]
        for path in glob_paths(spark, base_dir, f"*/{_DDL_FILE}")
    ]
    table_paths = {
        f"{quoted(database)}.{quoted(path.rpartition('/')[2])}": path for path in paths
    }
    for name in filter(spark.catalog.tableExists, table_paths):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is a table that is not external; choose another database"
            )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    for name, path in table_paths.items():
        ddl = read_text(spark, f"{path}/{_DDL_FILE}")
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} {ddl} LOCATION '{location}'")
    return list(table_paths)


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read the table `database.name` from the session's catalog."""
    return spark.table(f"{quoted(database)}.{quoted(name)}")
