"""Jobs that run the operators with production settings on a folder of tables.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) for a subset of them, ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    lit,
    octet_length,
    struct,
    transform,
    when,
)

from tillframe.llm import (
    jaccard,
    language_id,
    language_model,
    markup,
    mixing,
    packing,
    page_differencing,
    quality,
    sharding,
    vector_search,
    warc_reading,
    warc_writing,
)
from tillframe.llm.rows import sample_labelled_docs
from tillframe.llm.tasks import apply_text_udf, encode_utf8
from tillframe.session import materialize, scratch_folder

# Maximum number of labelled documents used to fit each classifier. Other steps use every row.
MAX_TRUSTED_EXAMPLES = 200_000
MAX_LANGUAGE_EXAMPLES = 20_000
MAX_DOMAIN_EXAMPLES = 20_000

# Target share of tokens for each domain (here, a language) in the mixture.
TARGET_WEIGHTS = {"en": 0.50, "de": 0.19, "fr": 0.19, "es": 0.12}

# One fold of the documents is held out from language model training to measure generalisation.
FOLDS, HELD_OUT_FOLD = 7, 2

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
SHARD_BYTES = 16 << 20

# Embeddings are quantised to integers at this scale, and every twentieth id is used as a query.
EMBEDDING_SCALE = 64
QUERY_EVERY = 20
NEIGHBOURS = 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fit_quality(docs: DataFrame, folder: str) -> np.ndarray:
    """Fit log ratios of documents labelled high-quality and non-toxic against all of ``docs``."""
    trusted_labels = read_table(docs.sparkSession, folder, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    return quality.fit_log_ratios(
        sample_labelled_docs(docs, trusted_labels, MAX_TRUSTED_EXAMPLES), docs
    )


def fit_languages(docs: DataFrame, folder: str) -> language_id.TextModel:
    """Fit a language classifier on the recorded languages of documents labelled high-quality."""
    return language_id.fit_text_model(
        _sample_trusted_docs(docs, folder, MAX_LANGUAGE_EXAMPLES)
    )


def fit_mixture(
    docs: DataFrame,
    folder: str,
    budget_share: float | None = None,
    max_rate: float = 1.0,
) -> mixing.Mixture:
    """Fit sampling rates for ``TARGET_WEIGHTS``, learning domains from high-quality documents.

    Without a ``budget_share`` the mixture is as large as its scarcest domain allows.
    """
    examples = _sample_trusted_docs(docs, folder, MAX_DOMAIN_EXAMPLES).selectExpr(
        "text", "lang AS domain"
    )
    classifier = mixing.fit_domain_classifier(examples, list(TARGET_WEIGHTS))
    memberships = mixing.predict_domain_memberships(docs, classifier)
    if budget_share is None:
        memberships = materialize(memberships, "memberships")
        budget_share = mixing.compute_max_budget_share(
            memberships, TARGET_WEIGHTS, max_rate
        )
    return mixing.fit_rates(memberships, TARGET_WEIGHTS, budget_share, max_rate)


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into chunks with token ids, their checksum and a sequence offset.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = packing.tokenize_and_chunk(docs, tokenizer_path, END_ID)
    return chunks.withColumns(
        {"ids_crc32": crc32("ids"), "offset": lit(0).cast("long")}
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's quality metrics and score, and whether it passes the filter."""
    docs = read_table(spark, folder, "documents")
    return quality.evaluate_quality(docs, fit_quality(docs, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a model trained on those not ``held_out``."""
    docs = read_table(spark, folder, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)
    scores = language_model.score_texts(
        docs, language_model.fit_language_model(docs[~held_out])
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-document sampling rates for a corpus-sized mixture at ``TARGET_WEIGHTS``."""
    docs = read_table(spark, folder, "documents")
    rates = fit_mixture(docs, folder, budget_share=1.0, max_rate=4.0).rates
    posteriors = [
        col("posterior")[i].alias(f"p_{name}") for i, name in enumerate(TARGET_WEIGHTS)
    ]
    return rates.select(
        "key.doc_id", "n_rows", "n_tokens", *posteriors, "rate", "copies"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of direct matches."""
    return jaccard.cluster_near_duplicates(read_table(spark, folder, "documents"))


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document chunk to a training sequence and batch, omitting its token ids."""
    assigned_chunks = packing.bucket_chunks(
        build_token_chunks(read_table(spark, folder, "documents")).drop("ids")
    )
    return assigned_chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "batch_id",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return page_differencing.extract_main_text(read_table(spark, folder, "pages"))


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each document and page; a row has a ``doc_id`` or a ``page_id``.

    Pages provide text, host and declared language. Documents have no markup and use their source
    as the host. A document's recorded language is used only as a label in the training sample.
    """
    docs = read_table(spark, folder, "documents")
    pages = read_table(spark, folder, "pages")
    null_id = lit(None).cast("long")
    doc_features = docs.select(
        struct("doc_id", null_id.alias("page_id")).alias("key"),
        "text",
        col("source").alias("host"),
        lit(None).cast("string").alias("declared"),
    )
    page_features = pages.select(
        struct(null_id.alias("doc_id"), "page_id"),
        apply_text_udf(spark, encode_utf8("html"), _extract_content_text, "string"),
        markup.extract_host("url"),
        markup.extract_declared_language("html"),
    )
    predictions = language_id.identify_languages(
        doc_features.union(page_features), fit_languages(docs, folder)
    )
    return predictions.select("key.*", *predictions.columns[1:])


def document_shards(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents to shards of at most ``SHARD_BYTES`` of text and return their assignments.

    ``output_dir`` defaults to a scratch directory.
    """
    docs = read_table(spark, folder, "documents")
    hash_columns = ["doc_id", "text"]
    size = octet_length(encode_utf8()).cast("long")
    directory = sharding.build_directory(docs, hash_columns, size, SHARD_BYTES)
    sharded_docs = sharding.assign_shards(docs, hash_columns, directory)
    written_docs = sharding.write_shards(
        sharded_docs, output_dir or scratch_folder(spark, "shards")
    )
    manifest = written_docs.select("doc_id", size.alias("n_bytes"), "shard_id").join(
        directory, "shard_id"
    )
    return manifest.select("doc_id", "n_bytes", *directory.columns)


def archive_round_trip(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, then read them back and index the records.

    ``output_dir`` defaults to a scratch directory.
    """
    output_dir = output_dir or scratch_folder(spark, "warc")
    warc_writing.write_archives(
        read_table(spark, folder, "pages"), output_dir, datetime.now(UTC)
    )
    return warc_writing.index_archived_pages(
        warc_reading.read_archives(spark, output_dir)
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find each query embedding's nearest neighbours by inner product, excluding itself."""
    scaled = transform("embedding", lambda x: x.cast("double") * EMBEDDING_SCALE)
    # Non-finite values become null, which excludes their vector from the search.
    quantised = transform(scaled, lambda x: when(F.abs(x) < float("inf"), floor(x)))
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantised.alias("vector")
    )
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0).toDF(
        "query_id", "vector"
    )
    return vector_search.search(
        vector_search.build_approximations(vectors), queries, NEIGHBOURS
    )


def _sample_trusted_docs(docs: DataFrame, folder: str, max_examples: int) -> DataFrame:
    high_quality_labels = read_table(docs.sparkSession, folder, "labels").filter(
        "quality = 1"
    )
    return sample_labelled_docs(docs, high_quality_labels, max_examples)


def _extract_content_text(pages: pa.Array) -> pa.Array:
    lines = map(markup.page_lines, pages.to_pylist())
    return pa.array(
        ["\n".join(line.text for line in page if not line.furniture) for page in lines]
    )
