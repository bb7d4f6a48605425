"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Every stage is a function of ``(spark, docs, sf_dir)``, and all but the last preserve their input columns.
Stages accept full texts of any length and return no rows for empty input. For the handling of nulls, ties, duplicate
rows and extra columns, see the operator that each stage calls.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from waitwatch.llm.bpe import tokenizer_path
from waitwatch.llm.line_dedup import remove_duplicate_lines
from waitwatch.llm.mixing import assign_cyclic_weights, mix_sources
from waitwatch.llm.packing import pack_documents, explode_chunks
from waitwatch.llm.quality import QualityConfig, drop_low_quality
from waitwatch.llm.queries import PACKING_TOKENIZER
from waitwatch.llm.simhash import drop_near_duplicates
from waitwatch.session import get_session
from waitwatch.sources.datasets import dataset_location
from waitwatch.storage import Location, interim_tables, stage


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outliers in their language and source."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, drop documents that become too short, and recompute ``n_chars`` if present."""
    deduped_df = remove_duplicate_lines(docs, least_words=QualityConfig.least_words)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Documents with no words are dropped."""
    return mix_sources(docs, assign_cyclic_weights(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences. Return one row per chunk with its token ids, their checksum and its position."""
    chunks_df = explode_chunks(pack_documents(docs, tokenizer_path(PACKING_TOKENIZER)))
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``. Each stage reads the previous stage's Parquet output."""
    docs = spark.read.parquet(dataset_location(sf_dir, "documents"))
    *intermediate_stages, (_, final_stage_fn) = STAGES
    with interim_tables(spark) as materialize:
        for _, stage_fn in intermediate_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return stage(final_stage_fn(spark, docs, sf_dir))


def build_corpus(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, str]:
    """Like ``run``, but save each stage's Parquet output under ``output_dir`` and return the paths by stage name.

    An interrupted build resumes after its last completed stage, so use a new ``output_dir`` for new input. Each stage
    attempt writes to its own directory. Partial output from failed attempts is neither read nor cleaned up.
    """
    input_path = dataset_location(sf_dir, "documents")
    stage_paths = {}
    for name, stage_fn in STAGES:
        last_attempt = max(
            (int(entry) for entry in Location(spark, f"{output_dir}/{name}").names()),
            default=0,
        )
        output_path = f"{output_dir}/{name}/{last_attempt}"
        if not Location(spark, f"{output_path}/_SUCCESS").exists():
            output_path = f"{output_dir}/{name}/{last_attempt + 1}"
            stage_fn(spark, spark.read.parquet(input_path), sf_dir).write.parquet(
                output_path
            )
        input_path = stage_paths[name] = output_path
    return stage_paths


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="where the stages' results are kept; name it again to resume"
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of where spark-submit points",
    )
    parser.add_argument(
        "--input-gb",
        type=float,
        help="the size of the documents, by which shuffles are sized",
    )
    args = parser.parse_args()
    spark = get_session(args.local_cores, input_gb=args.input_gb)
    for name, path in build_corpus(spark, args.data_dir, args.output_dir).items():
        print(f"{name}: {spark.read.parquet(path).count()} rows in {path}")


if __name__ == "__main__":
    main()
