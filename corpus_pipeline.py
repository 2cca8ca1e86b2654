"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove exact duplicates and keep one document per near-duplicate
group. The remaining documents are resampled to the target source weights, which repeats some of
them, and packed so that no sequence contains two copies of the same document. Every stage except
the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from ringrank.llm.corpus import read_corpus_table
from ringrank.llm.exact_duplicates import drop_exact_duplicates
from ringrank.llm.jobs import severity_model
from ringrank.llm.mixing import mix_sources
from ringrank.llm.near_duplicates import drop_near_duplicates
from ringrank.llm.packing import pack_documents
from ringrank.llm.toxicity import drop_toxic
from ringrank.sources.outputs import OverwriteTable
from ringrank.sources.scratch import resolve_output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in `sf_dir`.

    Rows are classified by text only; null and empty texts are kept. If there are no labels, all
    rows are kept.
    """
    return drop_toxic(docs, severity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, keeping the smallest id. Null and empty texts are treated as equal.

    Rows with a null id are dropped. For duplicate ids, only the row whose text sorts first is
    considered.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the smallest id per group and all texts without words.

    Null and duplicate ids are handled as in `remove_copies`.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each row unchanged up to three times.

    A null source is treated as a separate source, and a null text has size zero.
    """
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a bin. Rows without words get no bin.

    Rows with the same id, including null, are numbered as copies of one document.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the bin assignments.

    Each stage's output is written as Parquet under the stage name and read back by the next stage.
    With `resume`, an interrupted run continues after the last completed stage. Empty input
    produces empty output.
    """
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir)
    input_path = sf_dir
    for name, stage in STAGES:
        stage_table = OverwriteTable(spark, f"{output_root}/{name}")
        if not (resume and stage_table.note("origin") == input_path):
            stage_table.publish(
                stage(spark, docs, sf_dir), notes={"origin": input_path}
            )
        docs = stage_table.read()
        input_path = stage_table.folder()
    return docs
