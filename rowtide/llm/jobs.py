"""Jobs that run each operator with its production settings on a full table from a corpus directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import secrets
from rowtide.llm.byte_pairs import BytePairCodec
from rowtide.llm.embedding_dedup import cluster_similar_vectors
from rowtide.llm.frames import prepare_text_batches
from rowtide.llm.html_articles import extract_articles
from rowtide.llm.jaccard_join import cluster_similar_documents
from rowtide.llm.language import LanguageModel
from rowtide.llm.mixing import Level, mix
from rowtide.llm.pivot_search import PivotTable, fixed_point
from rowtide.llm.toxicity import ToxicityModel
from rowtide.operators.skew import broadcast_if_small

RANK_FILE = "byte_bpe_50k.tiktoken"

# Training mix settings: the sources in each non-web domain, and the domain and language weights.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "forums": ("src4", "src5", "src6", "src7"),
    "news": ("src8", "src9", "src10", "src11"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.2, "forums": 0.15, "news": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the 50k byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return BytePairCodec.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def training_mix() -> list[Level]:
    """Return the domain, language and source levels. Sources have equal weights; unlisted languages get a small one."""
    domain = F.lit("web")
    for name, sources in DOMAIN_SOURCES.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return [
        Level(domain, DOMAIN_WEIGHTS),
        Level("lang", LANGUAGE_WEIGHTS, other=0.02),
        Level("source"),
    ]


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, along with its length in code points."""
    pages = prepare_text_batches(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extract_articles(pages).withColumn("n_chars", F.length("text").cast("long"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    tokenized = _read_texts(spark, data_dir).select(
        "doc_id", load_codec(tokenizer_dir).round_trip("text").alias("coded")
    )
    return tokenized.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("coded.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def best_matches(
    spark: SparkSession, data_dir: str, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for each one whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", fixed_point("embedding", 1024)
    )
    return PivotTable.build(vectors).search(
        vectors.where(F.col("vec_id") % query_every == 0), k
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and flag the one to keep per cluster."""
    return cluster_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, label_column="label"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One fifth of the documents are ``held_out`` from training for evaluation."""
    held_out = _fold(5) == 0
    labels = (
        read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    )
    texts = _read_texts(spark, data_dir)
    model = ToxicityModel.fit(
        texts.join(broadcast_if_small(labels, labels.count()), "doc_id")
    )
    scored = texts.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training mix with as many tokens as the corpus, upsampling small branches for up to three epochs."""
    return mix(read_table(spark, data_dir, "documents"), training_mix(), max_epochs=3)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based matches.

    An ``assign`` span covers the whole assignment, from its name to the end of its value.
    """

    def to_sortable_span(span: Column) -> Column:
        rank = F.array_position(F.lit(list(secrets.SECRET_KINDS)), span["kind"])
        label = F.concat_ws(":", span["kind"], span["match_start"], span["end"])
        return F.struct(span["match_start"], rank, span["end"], label.alias("label"))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_span))["label"], ","
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    texts = _read_texts(spark, data_dir)
    return texts.withColumn(
        "found", secrets.find_secrets("text", secrets.find_common_words(texts))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secrets.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("found").alias("spans"),
        F.array_max("found.bits").alias("most_bits"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. One third of the documents are ``held_out`` from training for evaluation."""
    held_out = _fold(3) == 1
    model = LanguageModel.fit(read_table(spark, data_dir, "documents").where(~held_out))
    predictions = _read_texts(spark, data_dir).select(
        "doc_id", model.identify("text").alias("found")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.9 on three-word shingles."""
    return cluster_similar_documents(
        read_table(spark, data_dir, "documents"), n_words=3, threshold=0.9
    ).drop("n_rows")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_text_batches(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
