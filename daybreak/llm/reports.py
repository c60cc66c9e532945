"""Reports that run each operator with standard settings on a full table in a Parquet folder.

Large results are reduced to counts and SHA-256 digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from daybreak import files
from daybreak.llm import bpe, chat, language, pii, search, vectors
from daybreak.llm.embedding_dedup import near_duplicates
from daybreak.llm.jaccard import cluster_near_duplicates
from daybreak.llm.mixing import plan_mix
from daybreak.llm.pii_examples import generate_labelled_table
from daybreak.llm.substring_dedup import remove_duplicate_substrings
from daybreak.llm.token_counts import count_tokens
from daybreak.llm.vocabulary import Vocabulary

TOKEN_LIMIT = 512
QUANTIZATION_SCALE = 256
QUERY_SPACING = 50
NEIGHBOURS = 5
MIX = {"weights": (3, 1, 2), "share": 1.5, "max_epochs": 2}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the table at ``<folder>/<table>.parquet``."""
    return spark.read.parquet(files.join(folder, f"{table}.parquet"))


def get_reference_sql(report: str) -> str:
    """Load an exact report's reference query: brute-force DuckDB SQL over all pairs or windows."""
    return (resources.files(__package__) / "sql" / f"{report}.sql").read_text(
        encoding="utf-8"
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the third marked ``held_out`` from training."""
    documents = read(spark, folder, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = language.train(documents.filter(~is_held_out))
    predictions_df = language.identify(documents.select("doc_id", "text"), model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), *predictions_df.columns[2:]
    )


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.encode(documents, Vocabulary.load(), and_decode=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the result."""
    rendered_df = chat.render(chat.format_turns(turns))
    parsed_df = rendered_df.withColumns(
        {
            "turns": chat.parse(col("text")),
            "loss": chat.extract_loss_text(col("segments")),
        }
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "valid",
    )


def token_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's size, whether it exceeds the token limit, and how many chars fit."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(documents, Vocabulary.load(), [TOKEN_LIMIT]).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        col("fitting_chars")[0].alias("fitting_chars"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link and cluster near-duplicate vectors within each label, at cosine similarity 0.98."""
    return near_duplicates(read(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed as duplicates of earlier documents, and hash the remaining text."""
    deduped_df = remove_duplicate_substrings(
        read(spark, folder, "documents").select("doc_id", "text")
    )
    normalised = regexp_replace(
        coalesce("text", lit("")), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(normalised), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth vector by quantized inner product."""
    quantized = vectors.quantize(col("embedding"), QUANTIZATION_SCALE)
    vectors_df = read(spark, folder, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return search.top_k(
        vectors_df.filter(col("vec_id") % QUERY_SPACING == 0), vectors_df, NEIGHBOURS
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by five-word shingles at Jaccard similarity 0.75."""
    return cluster_near_duplicates(read(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of its regex matches."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    pii_df = pii.find(documents, pii.train(generate_labelled_table(documents)))
    matches = F.filter("pii_spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return size(F.filter(matches, lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return pii_df.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in pii.PATTERN_KINDS),
        sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    plan_df = plan_mix(read(spark, folder, "documents"), **MIX)
    sampled_words = col("size") * col("copies")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )
