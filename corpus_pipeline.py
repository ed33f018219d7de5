"""Pipeline that turns raw documents into token ids for training.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage. All but the
last return the columns of ``documents``; any other columns are dropped. No stage truncates long texts, and every stage
accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import jobs, secrets
from rowtide.llm.frames import prepare_text_batches, materialize
from rowtide.llm.jaccard_join import drop_near_duplicates
from rowtide.llm.language import LanguageModel
from rowtide.llm.mixing import mix

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

MIN_LANGUAGE_SHARE = 0.6
# Bilingual texts are valid too: their words are labelled with high confidence, about half in each language.
MIN_BILINGUAL_CONFIDENCE = 0.8
MIN_BILINGUAL_SHARE = 0.4
MIX_TOKEN_FRACTION = 0.7


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Predict ``lang`` with a model trained on the labelled documents, and drop documents it cannot classify.

    A text is kept if one language has at least ``MIN_LANGUAGE_SHARE`` of its words, or if it meets the bilingual
    confidence and share thresholds. Null texts, texts without letters and even mixes of three or more languages are
    dropped. If there are no labelled documents to train on, only null texts and texts without letters are dropped.
    Duplicate rows are preserved.
    """
    docs = docs.select(*COLUMNS)
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Explode a one-element array, since filtering directly on the UDF result would make Spark evaluate it twice.
    predictions = prepare_text_batches(docs).withColumn(
        "found", F.explode(F.array(model.identify("text")))
    )
    share = F.col("found.score")
    confidence = F.col("found.confidence")
    is_bilingual = (confidence >= MIN_BILINGUAL_CONFIDENCE) & (
        share >= MIN_BILINGUAL_SHARE
    )
    accepted = predictions.where((share >= MIN_LANGUAGE_SHARE) | is_bilingual)
    return accepted.withColumn("lang", F.col("found.lang")).select(*COLUMNS)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest id in each cluster.

    Rows that share an id are deduplicated. Null or blank texts and rows with a null id are kept without clustering.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), n_words=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with ``[SECRET]`` and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    docs = prepare_text_batches(docs.select(*COLUMNS))
    redacted = docs.withColumn(
        "text", secrets.redact("text", secrets.find_common_words(docs))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample ``MIX_TOKEN_FRACTION`` of the corpus without replacement, using the training mix weights.

    A null language or source forms its own group. Null and blank texts are dropped, and duplicate rows are kept or
    dropped together.
    """
    return mix(
        docs.select(*COLUMNS), jobs.training_mix(), share_of_corpus=MIX_TOKEN_FRACTION
    ).select(*COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and flag whether they decode back to it. Null texts have no tokens."""
    encoded = prepare_text_batches(docs.select(*COLUMNS)).withColumn(
        "coded", jobs.load_codec().round_trip("text")
    )
    return encoded.selectExpr(
        "doc_id",
        "lang",
        "source",
        "coded.ids AS token_ids",
        "bigint(size(coded.ids)) AS n_tokens",
        "coded.decoded = binary(nvl(text, '')) AS decodes_to_text",
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_copies", remove_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table ``documents`` in ``sf_dir``, writing each result under ``spark.checkpoint.dir``."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
