"""Predefined corpus queries, each a function of ``(spark, data_dir)``.

They return counts and digests instead of full texts, so that runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from driftcut.llm import (
    chat,
    decontamination,
    language,
    near_duplicates,
    packing,
    pii,
    quality,
    repeats,
    tokens,
    urls,
    warc,
)
from driftcut.llm.pii_patterns import DETECTORS
from driftcut.llm.tables import load
from driftcut.workspace import create_run_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "org", "/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/es/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/en/1"),
    urls.UrlRule(urls.ALLOW, "com", "/fr/"),
    urls.UrlRule(urls.BLOCK, "com", "/de/"),
)


def _sha256(text: Column) -> Column:
    return sha2(text, 256)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the resulting windows, and hash each conversation's turns and loss targets.

    SHA-256 cannot be computed from partial digests, so this report, unlike the formatting step, requires
    the text of each conversation to fit in a single row.
    """
    conversations = (
        chat.parse_windows(chat.format_conversations(turns))
        .groupBy("conv_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(first_turn, new_turns, loss_text))) AS windows"
            ),
            expr("sum(formatted_chars) AS formatted_chars"),
        )
        .selectExpr(
            "*",
            "flatten(windows.new_turns) AS turns",
            "array_join(windows.loss_text, '') AS loss",
        )
    )
    transcript = expr(
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    )
    return conversations.select(
        "conv_id",
        expr("bigint(size(turns)) AS n_turns"),
        _sha256(transcript).alias("turns_sha256"),
        expr("bigint(length(loss)) AS loss_chars"),
        _sha256(col("loss")).alias("loss_sha256"),
        "formatted_chars",
        expr("bigint(size(windows)) AS n_windows"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII match counts by kind, a digest of their offsets, and all spans (revealing terms last)."""
    kinds = [detector.kind for detector in DETECTORS]

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def serialise_spans(ordered_kinds: list[str]) -> Column:
        spans = concat(*map(filter_spans, ordered_kinds))
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii.find_personal_data(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        _sha256(serialise_spans(kinds)).alias("base_sha256"),
        serialise_spans([*kinds, pii.TERM_KIND]).alias("spans"),
    )


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces with the standard tokenizer and add an ``ids_crc32`` checksum to each."""
    pieces = tokens.tokenize(
        docs, tokens.tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document pieces into 4096-token sequences and return the position of each piece."""
    return packing.pack_pieces(
        checksummed_pieces(load(spark, data_dir, "documents")).drop("ids")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with ``URL_RULES``, falling back to the models trained on those rules."""
    return urls.classify_urls(load(spark, data_dir, "pages"), URL_RULES)


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in the new directory ``archive_dir``, then read them back and index them."""
    archive_dir = archive_dir or create_run_folder(spark, "archives").path
    warc.write_archives(load(spark, data_dir, "pages"), archive_dir)
    return warc.index_captures(warc.read_archives(spark, archive_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, the number of words in repeated 35-grams, and a digest of the rest."""
    remaining_words = regexp_extract_all(
        "remainder", lit(f"[^{repeats.SEPARATORS}]++"), 0
    )
    return repeats.find_repeats(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(array_join(remaining_words, " ")).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its words in benchmark 10-grams, and a count and digest of matched items."""
    contamination = decontamination.find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        expr("bigint(size(item_ids)) AS n_items"),
        _sha256(
            expr("array_join(sort_array(cast(item_ids AS array<string>)), ',')")
        ).alias("items_sha256"),
        expr("n_hit > 0 AS contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return near_duplicates.duplicate_classes(load(spark, data_dir, "documents")).select(
        "doc_id", "class_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after per-source boilerplate removal."""
    verdicts = quality.assess_quality(load(spark, data_dir, "documents"))
    return verdicts.select(
        "doc_id", *quality.METRIC_COLUMNS, "base_failed", "kept", "n_removed_words"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% ``held_out`` split."""
    docs = load(spark, data_dir, "documents")
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )
