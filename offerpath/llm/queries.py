"""Predefined queries that run each corpus operator on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    substring_index,
    when,
)

from offerpath.llm import (
    bpe,
    embeddings,
    lines,
    minhash,
    packing,
    passages,
    quality,
    templates,
    toxicity,
    warc,
)
from offerpath.llm.frames import store
from offerpath.llm.labels import is_held_out
from offerpath.operators.joins import lookup
from offerpath.sources.catalog import load_table
from offerpath.workspace import new_scratch_path

PACKING_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def load_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the labels for training, excluding held-out ids."""
    return load_table(spark, folder, "labels").where(~is_held_out())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity and classify it with fixed and per-language thresholds."""
    docs = load_table(spark, folder, "documents")
    labels = load_training_labels(spark, folder)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return toxicity.flag_toxic(scored.select("doc_id", "lang", "score"), labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, returning every document."""
    cleaned = lines.drop_duplicate_lines(load_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vectors at a cosine similarity threshold of 0.95 and keep the first per cluster."""
    return embeddings.group_similar_vectors(load_table(spark, folder, "embeddings"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page using its host's template."""
    articles = templates.extract_articles(load_table(spark, folder, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return minhash.group_near_duplicates(load_table(spark, folder, "documents"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC, read the archives back and resolve each revisit to its response."""
    archive_path = new_scratch_path(spark)
    warc.write_archives(load_table(spark, folder, "pages"), archive_path)
    headers = col("headers")
    records = store(
        warc.read_archives(spark, archive_path).select(
            headers[warc.PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
            octet_length("payload").cast("long").alias("stored_bytes"),
            substring_index(headers["warc-payload-digest"], ":", -1).alias(
                "payload_digest"
            ),
            headers["warc-type"].alias("record_type"),
            coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    is_revisit = col("record_type") == "revisit"
    responses = (
        records.where(~is_revisit)
        .select("response", "page_id", "stored_bytes")
        .distinct()
    )
    originals = responses.toDF("response", "original", "payload_bytes")
    resolved = lookup(records, originals, ["response"])
    refers_to = when(is_revisit, col("original")).alias("refers_to")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Mark documents as ``kept`` if they pass the base rules and the boosted-tree classifier."""
    docs = load_table(spark, folder, "documents")
    scored = quality.score_quality(
        docs, quality.fit_quality(docs, load_training_labels(spark, folder))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality_score")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenise every document and pack its pieces into 2,048-token sequences."""
    vocabulary = bpe.Vocabulary.from_json(bpe.tokenizer_file(PACKING_VOCABULARY))
    pieces = packing.tokenize_into_pieces(
        load_table(spark, folder, "documents"), vocabulary
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the multilingual vocabulary, and hash both results."""
    vocabulary = bpe.Vocabulary.from_ranks(bpe.tokenizer_file(MULTILINGUAL_RANKS))
    docs = load_table(spark, folder, "documents")
    return bpe.encode_texts(docs, vocabulary, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages of at least 400 bytes and report removal statistics per document.

    A duplicate passage of over 50 words can be shorter than 400 bytes. Only the last two columns
    account for these: ``n_removed_with_words`` counts the bytes removed by either rule, and
    ``text`` is the remaining text.
    """
    cleaned = passages.drop_duplicate_passages(
        load_table(spark, folder, "documents"), min_words=51
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_by_bytes")).alias("n_removed"),
        size("removed_by_bytes").cast("long").alias("n_spans"),
        sha2("kept_by_bytes", 256).alias("kept_sha256"),
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed_with_words"),
        "text",
    )
