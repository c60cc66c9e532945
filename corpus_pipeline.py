"""From raw documents to token ids: identify, deduplicate, mask, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last return ``DOCUMENT_COLUMNS``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, xxhash64

from daybreak.llm import bpe, jaccard, language, mixing, pii, reports
from daybreak.llm.pii_examples import generate_labelled_table
from daybreak.llm.vocabulary import Vocabulary
from daybreak.scratch import release_shuffles, stored
from daybreak.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SHARE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents where one detected language accounts for at least half of the words.

    Drops texts that are null or contain no letters, and fills a null ``lang`` with the prediction.
    If no document is labelled, the model cannot be trained and every text containing a letter is
    kept as ``und``.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = language.train(docs)
    is_confident = col("score") >= (MIN_LANGUAGE_SHARE if model.is_trained else 0)
    identified_df = language.identify(docs, model).filter(
        is_confident & (size("lang_spans") > 0)
    )
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Rows with the same id and text are kept once. Rows with a null id are always kept, and texts
    without words are not considered near-duplicates of each other.
    """
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    masked_df = pii.redact(
        docs.select(*DOCUMENT_COLUMNS), pii.train(generate_labelled_table(docs))
    )
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target weight by word count.

    A document sampled twice produces two rows. A document without words is emitted once per full
    pass over its source.
    """
    return mixing.mix(docs.select(*DOCUMENT_COLUMNS), **reports.MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens.

    ``round_trip`` indicates whether the ids decode back to the original text.
    """
    digest = xxhash64(coalesce("text", lit("")))
    docs = docs.select(*DOCUMENT_COLUMNS, digest.alias("digest"))
    encoded_df = bpe.encode(docs, Vocabulary.load(), and_decode=True)
    checks = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trip": digest == col("digest"),
    }
    return encoded_df.withColumns(checks).drop("text", "digest")


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results in shared storage."""
    docs = reports.read(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = stored(stage(spark, docs, sf_dir))
        release_shuffles(spark)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
