"""Pipeline that turns a documents table into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory. Every
stage except the last preserves its input columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, ltrim, size, struct, when

from offerpath.llm import bpe, lines, minhash, packing, passages, toxicity
from offerpath.llm.frames import store
from offerpath.llm.queries import PACKING_VOCABULARY, load_training_labels
from offerpath.sources.catalog import load_table
from offerpath.workspace import release


def _pack_extra_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` and pack the rest in a struct so operators cannot overwrite them."""
    extra_df = docs.drop(*required_cols)
    extra_struct = struct(
        lit(True), *(extra_df[i] for i in range(len(extra_df.columns)))
    )
    return docs.select(*required_cols, extra_struct.alias("rest"))


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` from a DataFrame packed by `_pack_extra_columns`."""
    packed_cols = df.schema["rest"].dataType.names
    return df.select(
        *(col("rest")[n].alias(n) if n in packed_cols else n for n in docs.columns)
    )


def _drop_emptied_documents(
    edited_df: DataFrame, was_edited: Column, docs: DataFrame
) -> DataFrame:
    """Drop edited documents that are now blank and update ``n_chars`` for the other edited ones."""
    filtered_df = edited_df.where(
        ~was_edited | (ltrim("text", lit(" \t\n\v\f\r")) != "")
    )
    if "n_chars" in docs.columns:
        n_chars = when(was_edited, length("text")).otherwise(col("rest.n_chars"))
        filtered_df = filtered_df.withColumn(
            "rest", col("rest").withField("n_chars", n_chars)
        )
    return _restore_columns(filtered_df, docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    labels = load_training_labels(spark, sf_dir)
    model = toxicity.fit_toxicity(docs, labels)
    scored_df = toxicity.score_toxicity(
        _pack_extra_columns(docs, "doc_id", "text", "lang"), model
    )
    return _restore_columns(
        toxicity.flag_toxic(scored_df, labels).where(~col("rejected")), docs
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left blank."""
    deduped_df = lines.drop_duplicate_lines(_pack_extra_columns(docs, "doc_id", "text"))
    return _drop_emptied_documents(deduped_df, col("n_removed") > 0, docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return minhash.drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 400+ bytes or over 50 words, and drop documents left blank."""
    deduped_df = passages.drop_duplicate_passages(
        _pack_extra_columns(docs, "doc_id", "text"), min_words=51
    )
    return _drop_emptied_documents(deduped_df, size("removed") > 0, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ``ids``, their checksum, and its training sequence position."""
    vocabulary = bpe.Vocabulary.from_json(bpe.tokenizer_file(PACKING_VOCABULARY))
    packed_df = packing.pack_pieces(packing.tokenize_into_pieces(docs, vocabulary))
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("minhash_dedup", dedup_documents),
    ("suffix_array_dedup", dedup_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
