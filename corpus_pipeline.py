"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage consumes the full output of the previous one. All but the last return only the columns
of ``documents``. Empty input produces empty output at every stage, and texts are never truncated,
regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession

from dockhour.llm import credentials, jobs, mixing, quality, simhash
from dockhour.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from dockhour.sources.sinks import Outputs


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove short, repetitive and outlier documents, including null and empty texts.

    Duplicate rows are kept or dropped together. Null ids, languages and sources are allowed.
    """
    return quality.drop_low_quality(docs.select(*DOCUMENT_COLUMNS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster.

    Duplicate rows share a cluster, as do all texts that are null or contain no words.
    """
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. Keep all rows, even nulls."""
    return credentials.redact_secrets(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the mix weights, emitting each row zero to three times with its original id.

    Null is treated as a separate source. Texts that are null or contain no words are never sampled.
    """
    return mixing.mix_sources(docs.select(*DOCUMENT_COLUMNS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of their decoded text.

    Duplicate rows are preserved. A null text is treated as empty and has no ids.
    """
    return jobs.token_digests(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", hide_secrets),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir`` and return the final output.

    Each stage is written as Parquet to ``out_dir``, or to a new directory on shared storage, and
    read back by the next. Losing an executor therefore recomputes at most part of one stage.
    """
    outputs = Outputs(spark, out_dir)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = outputs.table(name, stage(spark, docs, sf_dir))
    return docs
