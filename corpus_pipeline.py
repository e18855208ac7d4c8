"""Pipeline that turns a raw corpus into training shards.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT

Each stage reads the full output of the previous stage and is written to Parquet before the next one
starts. Losing an executor therefore reruns at most one stage's tasks, and a failed job can be resumed.

Every stage processes texts without truncation, treats null text as empty, passes extra columns through
regardless of name, and returns an empty result for empty input. Null and duplicate ids are allowed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from lobbyflow.llm.decontamination import drop_contaminated
from lobbyflow.llm.mixing import mixed
from lobbyflow.llm.queries import (
    BENCHMARK,
    DOCUMENTS,
    NEAR_DUPLICATE_CONFIG,
    NUM_SHARDS,
    SOURCE_MIX,
    toxicity_model,
)
from lobbyflow.llm.sharding import store_shards, with_shards
from lobbyflow.llm.simhash import drop_near_duplicates
from lobbyflow.llm.toxicity import drop_toxic
from lobbyflow.session import get_or_create_session
from lobbyflow.storage import HadoopPath, generate_unique_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Duplicate rows are kept or dropped together. If the labels do not cover both classes, all rows are kept.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Ties keep a single row.

    Texts without words form one cluster.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATE_CONFIG)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Empty texts never match."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled copies keep their id.

    A null source is treated as its own source. A source with no words contributes no rows.
    """
    return mixed(docs, SOURCE_MIX)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns. Identical texts are co-located."""
    return with_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes to a subfolder of ``output``, which defaults to a new folder under ``spark.checkpoint.dir``.
    Stage attempts are numbered, so nothing is overwritten. With ``resume``, stages completed by an
    earlier run are read instead of recomputed; without it, ``output`` must be empty or not exist.
    The final stage writes one subfolder per shard; reading its files in name order yields the slots in order.
    """
    root = HadoopPath.of(spark, output or generate_unique_path(spark, "corpus"))
    if root.names() and not resume:
        raise FileExistsError(
            f"{root} is in use; resume that run or choose another folder"
        )
    docs = spark.read.parquet(DOCUMENTS.path(sf_dir))
    for stage_number, (stage_name, stage) in enumerate(STAGES, 1):
        stage_dir = root / f"{stage_number}-{stage_name}"
        attempt = len(stage_dir.names())
        if not (stage_dir / f"attempt-{attempt}" / "_SUCCESS").exists():
            attempt += 1
            stage_df = stage(spark, docs, sf_dir)
            if stage is assign_shards:
                store_shards(stage_df, f"{stage_dir}/attempt-{attempt}")
            else:
                stage_df.write.parquet(f"{stage_dir}/attempt-{attempt}")
        docs = spark.read.parquet(f"{stage_dir}/attempt-{attempt}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mix and shard a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that are complete in the output",
    )
    args = parser.parse_args()
    shards = run(
        get_or_create_session("corpus_pipeline"),
        args.data_dir,
        args.output,
        args.resume,
    )
    shards.groupBy("shard").count().orderBy("shard").show(NUM_SHARDS)


if __name__ == "__main__":
    main()
