"""Jobs that apply each corpus operator, with its production settings, to a whole table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from dockhour.llm import (
    bpe,
    chat,
    credentials,
    language,
    licenses,
    mixing,
    quality,
    search,
    simhash,
    toxicity,
)
from dockhour.llm.corpus import read_corpus
from dockhour.llm.vocabulary import load_vocabulary
from dockhour.sources.tables import scan_parquet, table_path

TOKENIZER_FILE = "word_bpe_49k.json"
QUERY_ID_STEP = 50
TOXICITY_THRESHOLD = 0.7

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id,
       score
FROM scored
QUALIFY rank <= 5
"""


def _in_fold(fold: int, n_folds: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on two thirds of the labels and score every document."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(1, 3)
    labels = scan_parquet(spark, table_path(data_dir, "labels"), ["doc_id", "toxic"])
    model = toxicity.train_toxicity_model(docs, labels.filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out, "score", predicted, "n_windows", "worst_window"
    )


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return each row's token count, token ids, and SHA-256 digests of the ids and decoded text.

    ``tokenizer`` is a file path that defaults to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return bpe.encode_documents(docs, load_vocabulary(path), decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return token_digests(read_corpus(spark, data_dir), tokenizer).drop("ids")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in every document, with counts and a digest for ``BASE_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(labels, ",")

    base_kinds = credentials.BASE_KINDS
    return credentials.find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess document quality with fixed rules and outlier detection by language and source."""
    return quality.assess_quality(read_corpus(spark, data_dir)).drop("row_key")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    return simhash.near_duplicate_groups(read_corpus(spark, data_dir)).drop("row_key")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of each embedding whose id is a multiple of 50."""
    vectors = search.quantize(read_corpus(spark, data_dir, "embeddings"))
    return search.top_k_search(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with source weights 1, 2, 3, ..."""
    return mixing.plan_mix(read_corpus(spark, data_dir)).drop("row_key")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, most restrictive category and matched sentence ids."""
    results = licenses.scan_licenses(read_corpus(spark, data_dir))
    array_cols = ("licenses", "sentence_ids")
    return results.withColumns({name: array_join(name, ",") for name in array_cols})


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents and classify all of them."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = language.train_language_model(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score", "rejected"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as training text, with the spans that count towards the loss."""
    return chat.format_conversations(
        scan_parquet(spark, table_path(data_dir, "conversations"))
    )
