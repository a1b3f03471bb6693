"""From raw documents to packed training sequences, in five stages.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus folder contains `documents.parquet` and `labels.parquet`, and `TOKENIZER_DIR` points to
the tokenizer directory. Each stage reads the previous stage's full output from a Parquet table in
shared storage, so losing an executor only reruns tasks of the current stage.

Every stage except the last preserves its input columns, regardless of their names. Null text is
treated as empty, text is read in full, and an empty corpus produces an empty result.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.llm import exact_dedup, mixing, near_dedup, packing, quality
from lapledger.settings import SPARK_CONF
from lapledger.storage import new_scratch_path, temporary_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled corpus and drop the documents it rejects."""
    corpus = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    # Use the same 20% holdout as `quality_scores`, so its metrics describe this model.
    is_holdout = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0

    model = quality.fit_quality_model(
        corpus, labels.filter(~is_holdout), metadata=["n_chars"]
    )
    return quality.drop_low_quality(docs, model)


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, including fully duplicate rows, keeping one row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by similar fingerprints and keep one with the smallest id per cluster."""
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.SHINGLE_WORDS, near_dedup.MAX_DISTANCE
    )


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of the word count.

    A document appears once per epoch that samples it and keeps its id. Documents with no words are
    dropped. One copy per source is truncated to fit the budget, so `n_chars` is recomputed.
    """
    mixed = mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, mixing.SOURCE_WEIGHTS)
    )
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return mixed.withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and return its pieces with their token ids and sequence positions.

    Use `packing.assemble_sequences` to aggregate the result into one row per sequence.
    """
    tokenizer_file = os.path.join(
        os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILENAME
    )
    pieces = packing.tokenise_into_pieces(
        docs, tokenizer_file, packing.EOS_TOKEN_ID, packing.SEQUENCE_TOKENS
    )
    packed = packing.pack_pieces(pieces, packing.SEQUENCE_TOKENS)
    return packed.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", deduplicate_exact),
    ("near_dedup", deduplicate_near),
    ("mixing", resample_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final output table.

    The result is written to `output`, which must not already exist, or to shared storage by
    default. Each stage's scratch tables are deleted when it finishes, and intermediate stage
    outputs are deleted at the end of the run.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with temporary_folder(spark, "corpus") as scratch_dir:
        paths = [f"{scratch_dir}/{name}" for name, _ in STAGES[:-1]]
        for (name, stage), path in zip(
            STAGES, [*paths, output or new_scratch_path(spark, "packed")]
        ):
            with temporary_folder(spark, name):
                result = stage(spark, docs, sf_dir)
                result.write.parquet(path)
            docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder with the documents and their labels")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    # Among other things, these settings let Spark clean up checkpoints from completed stages.
    builder = SparkSession.builder.appName("corpus-pipeline").config(map=SPARK_CONF)
    run(builder.getOrCreate(), args.corpus, args.output)


if __name__ == "__main__":
    main()
