"""Shared helpers for the corpus operators, including tokenization and deduplication by id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringrank.llm.id_sets import IdSet
from ringrank.operators.lookups import fits_broadcast
from ringrank.sources.scratch import materialize
from ringrank.sources.tables import get_table_path

# Space, tab, line feed, vertical tab, form feed and carriage return, for use in a character class.
SPACES = r"\x20\x09-\x0D"

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 2 * 2**20


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `embeddings` or `pages` table."""
    return spark.read.parquet(get_table_path(data_dir, table))


def limit_text_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default is 64 MiB. Each task holds several off-heap copies of a batch, which stay
    allocated after the task ends. The setting is not restored because it is read at execution time.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(TEXT_BATCH_BYTES))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def words() -> Column:
    """Tokenize `text` on whitespace."""
    return F.regexp_extract_all(text_or_empty(), F.lit(f"[^{SPACES}]+"), 0)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and, for each id, keep the row whose content sorts first.

    Duplicates are detected first by scanning only the ids. Rows with a unique id are shuffled only
    if the set of duplicate ids is too large to broadcast.
    """

    def select_min_per_key(wrapped: DataFrame) -> DataFrame:
        sort_key = F.struct(F.col("row")[content_col], F.col("row").cast("string"))
        return wrapped.groupBy(key).agg(F.min_by("row", sort_key).alias("row"))

    df = df.filter(F.col(key).isNotNull())
    duplicate_ids = df.groupBy(key).count().filter("count > 1").select(key)
    if not duplicate_ids.count():
        return df
    duplicate_ids, wrapped = materialize(duplicate_ids), df.select(
        key, F.struct("*").alias("row")
    )
    if not fits_broadcast(duplicate_ids):
        return select_min_per_key(wrapped).select("row.*")
    unique_rows, duplicate_rows = (
        wrapped.join(F.broadcast(duplicate_ids), key, how) for how in ("anti", "semi")
    )
    return unique_rows.union(select_min_per_key(duplicate_rows)).select("row.*")


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Return non-null `doc_id` and `text` columns, deduplicated by id."""
    deduplicated = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    return deduplicated.withColumn("text", text_or_empty())


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return `deduplicate_by_id(docs)` without the rows whose `kept` is false in `decisions`."""
    return IdSet.of(decisions.filter("NOT kept")).drop(deduplicate_by_id(docs))
