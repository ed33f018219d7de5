"""End-to-end tests for the jobs and the corpus pipeline."""

import html
import re
from collections import Counter
from hashlib import sha256
from random import Random
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rowtide.llm import jobs, statements
from rowtide.llm.frames import materialize
from tests.llm.prose import DOCUMENTS_SCHEMA, SYLLABLES, prose


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


def read_rows_by_id(data_dir, table_name):
    return {
        next(iter(row.values())): row
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.best_matches, statements.BEST_MATCHES_SQL),
        (jobs.embedding_duplicates, statements.EMBEDDING_DUPLICATES_SQL),
        (jobs.near_copies, statements.NEAR_DUPLICATES_SQL),
    ],
    ids=["best_matches", "embedding_duplicates", "near_copies"],
)
def test_jobs_match_reference_sql(spark, tables, job, statement):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{tables}/{name}.parquet'")
    assert sorted(map(tuple, job(spark, tables).collect())) == sorted(
        connection.sql(statement).fetchall()
    )


def test_extracts_article_from_every_page(spark, tables):
    def extract_expected_text(markup):
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page_id: extract_expected_text(page["html"])
        for page_id, page in read_rows_by_id(tables, "pages").items()
    }
    actual = jobs.page_articles(spark, tables).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)


def test_tokenization_round_trips_every_document(spark, tables):
    expected = {
        doc_id: sha256(row["text"].encode()).hexdigest()
        for doc_id, row in read_rows_by_id(tables, "documents").items()
    }
    assert {
        row.doc_id: row.decoded_sha256
        for row in jobs.token_digests(spark, tables).collect()
    } == expected


def test_reports_secrets_with_offsets(spark, tables):
    docs = read_rows_by_id(tables, "documents")
    actual = jobs.document_secrets(spark, tables).collect()
    assert len(actual) == len(docs) and any(row.n_assign for row in actual)
    for row in actual:
        hex_matches = [
            match
            for match in re.finditer("[0-9a-f]+", docs[row.doc_id]["text"])
            if len(match[0]) >= 16
        ]
        assert re.findall(r"hex:\d+:\d+", row.spans) == [
            f"hex:{match.start()}:{match.end()}" for match in hex_matches
        ]
        pattern_spans = re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans)
        assert row.n_assign + row.n_access + row.n_hex == len(pattern_spans)
        assert row.base_sha256 == sha256(",".join(pattern_spans).encode()).hexdigest()


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    # All passwords and keys are fake test values.
    expected_spans = {
        None: [],
        "": [],
        "token=xxxxxxxxxxx": [],
        "token=xxxxxxxxxxxx": ["assign:0:18"],
        '🙂 Token = "9f86d081884c7d659a2f"': ["assign:2:31", "hex:11:31"],
        '{"API_key": "AKIAXXXXEXAMPLEXXX"} passwd:xxxxxxxxxxxx': [
            "assign:2:31",
            "access:13:31",
            "assign:34:53",
        ],
        "password=Xk29vLq07TzB!r4": ["assign:0:21", "credential:9:24"],
        "pwd=token=Xk29vLq07TzB": ["assign:4:22", "credential:4:22"],
    }
    docs_df = spark.createDataFrame(
        list(enumerate(expected_spans)), "doc_id long, text string"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(jobs.document_secrets(spark, str(tmp_path)).collect())
    assert [row.spans for row in actual] == [
        ",".join(spans) for spans in expected_spans.values()
    ]
    for row, spans in zip(actual, expected_spans.values()):
        pattern_spans = [span for span in spans if not span.startswith("credential")]
        counts = Counter(span.partition(":")[0] for span in pattern_spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            counts["assign"],
            counts["access"],
            counts["hex"],
        )
        assert row.base_sha256 == sha256(",".join(pattern_spans).encode()).hexdigest()


def test_identifies_language_of_held_out_documents(spark, tables):
    docs = read_rows_by_id(tables, "documents")
    predictions = jobs.document_languages(spark, tables).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: crc32(b"%d" % doc_id) % 3 == 1 for doc_id in docs
    }
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in predictions if row.held_out
    ]
    assert sum(is_correct) > 0.96 * len(is_correct)


def test_detects_toxicity_in_held_out_documents(spark, tables):
    labels = read_rows_by_id(tables, "labels")
    predictions = jobs.toxicity_scores(spark, tables).collect()
    assert len(predictions) == len(read_rows_by_id(tables, "documents"))
    held_out = [row for row in predictions if row.held_out and row.doc_id in labels]
    confusion_matrix = Counter(
        (labels[row.doc_id]["toxic"], row.predicted) for row in held_out
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] < 0.03 * confusion_matrix[0, 0]
    )


def test_mixture_token_shares_match_domain_weights(spark, tables):
    tokens_by_source = dict(
        jobs.mixed_documents(spark, tables).groupBy("source").sum("n_tokens").collect()
    )
    for domain, sources in jobs.DOMAIN_SOURCES.items():
        share = sum(tokens_by_source[source] for source in sources) / sum(
            tokens_by_source.values()
        )
        assert share == pytest.approx(jobs.DOMAIN_WEIGHTS[domain], abs=0.03)


def test_each_pipeline_stage_produces_expected_output(spark):
    rng = Random(1)
    clean = [
        (prose(rng, 80, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    edge_cases = {
        100: (clean[0][0] + " Kaki.", "ka"),
        101: (clean[1][0], None),
        102: (None, "ka"),
        103: ("", None),
        104: (" ".join(prose(rng, 30, language) for language in SYLLABLES), None),
        # The password is a fake test value.
        105: (prose(rng, 50, "or") + " pwd=Tq7$wL9z", None),
        106: (prose(rng, 30_000, "él"), None),
    }
    rows = [
        (doc_id, *row, f"src{doc_id % 3}" if doc_id else None, None)
        for doc_id, row in [*enumerate(clean), *edge_cases.items()]
    ]
    docs_df = spark.createDataFrame([*rows, rows[2]], DOCUMENTS_SCHEMA)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert tuple(docs_df.columns) == corpus_pipeline.COLUMNS
        docs_df = materialize(
            stage(
                spark, docs_df.withColumns({"found": F.lit(1), "epoch": F.lit(2)}), ""
            )
        )
        stage_outputs.append(sorted(docs_df.collect(), key=lambda row: row.doc_id))
    identified, deduplicated, redacted, mixed, encoded = stage_outputs

    assert [row.doc_id for row in identified] == sorted(
        [*range(60), 2, 100, 101, 105, 106]
    )
    assert [row.lang for row in identified[-3:]] == ["ka", "or", "él"]
    assert [row.doc_id for row in deduplicated] == [*range(60), 105, 106]
    assert [row.text for row in redacted] == [
        row.text.replace("Tq7$wL9z", "[SECRET]") for row in deduplicated
    ]
    assert set() < set(mixed) <= set(redacted)
    assert [row.doc_id for row in encoded] == [row.doc_id for row in mixed]
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids) > 0
        for row in encoded
    )


def test_language_stage_keeps_bilingual_texts_and_drops_unknown_script(spark):
    rng = Random(2)
    labelled = [
        (prose(rng, 80, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    bilingual = f"{prose(rng, 42, 'or')} {prose(rng, 38, 'ka')}"
    # Synthetic text made of random Cyrillic letters.
    unknown = " ".join("".join(rng.choices("абвгдежзиклмн", k=4)) for _ in range(8))
    rows = [
        (doc_id, *row, "src", None)
        for doc_id, row in enumerate([*labelled, (bilingual, None), (unknown, None)])
    ]
    filtered_df = corpus_pipeline.identify_languages(
        spark, spark.createDataFrame(rows, DOCUMENTS_SCHEMA), ""
    )
    assert dict(filtered_df.select("doc_id", "lang").collect()) == dict(
        enumerate([*(lang for _, lang in labelled), "or"])
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
