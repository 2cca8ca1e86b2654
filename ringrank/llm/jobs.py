"""Jobs that apply the corpus operators to full tables in a data directory, as flat reports."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringrank.llm.corpus import select_unique_texts, read_corpus_table
from ringrank.llm.exact_duplicates import exact_duplicates, collapse_whitespace
from ringrank.llm.licenses import scan_licenses
from ringrank.llm.mixing import allocate_copies
from ringrank.llm.near_duplicates import find_near_duplicates
from ringrank.llm.packing import pack_documents
from ringrank.llm.personal_data import KNOWN_KINDS, find_personal_data
from ringrank.llm.secret_scan import SECRET_PATTERNS, find_secrets
from ringrank.llm.toxicity import SeverityModel, fit_severity, grade_documents
from ringrank.llm.vector_duplicates import vector_duplicates


def packed_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences, placing copies of a text in separate sequences."""
    return pack_documents(read_corpus_table(spark, data_dir))


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit the toxicity model on documents that have a `toxic` flag in the `labels` table."""
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return fit_severity(read_corpus_table(spark, data_dir), labels)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity and flag toxic documents."""
    return grade_documents(
        read_corpus_table(spark, data_dir), severity_model(spark, data_dir)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its retained exact duplicate, with a hash to compare across corpora."""
    docs = read_corpus_table(spark, data_dir)
    digest = F.sha2(collapse_whitespace("text"), 256).alias("text_sha256")
    groups = exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept")
    return groups.join(select_unique_texts(docs).select("doc_id", digest), "doc_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group."""
    return find_near_duplicates(read_corpus_table(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys, tokens and passwords in each document."""
    return _build_span_report(
        find_secrets(read_corpus_table(spark, data_dir)), SECRET_PATTERNS
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII (addresses, numbers and other personal identifiers) in each document."""
    findings = find_personal_data(read_corpus_table(spark, data_dir))
    return _build_span_report(findings.documents, KNOWN_KINDS)


def vector_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to a near-duplicate group."""
    return vector_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix, with its source's target."""
    return allocate_copies(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def _build_span_report(findings: DataFrame, known_kinds: Collection[str]) -> DataFrame:
    """Report all spans per document, plus counts and a digest of the spans in `known_kinds`.

    The counts and digest do not depend on any model.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(items, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
