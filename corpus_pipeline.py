"""Five-stage pipeline that converts raw documents into token files for training.

Each stage takes a session, the output of the previous stage, and the source table directory, from
which it may read ``labels`` and ``benchmark``. Every stage except the last preserves its input
columns, including extra ones. Null text is treated as empty, null and duplicate ids are allowed,
and empty input produces empty output; see each operator for how it handles these cases.

Run it as ``spark-submit corpus_pipeline.py TABLES TOKENS --work-dir STAGES``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from reelmart.llm.corpus import read_table, fingerprint_tables
from reelmart.llm.curriculum import round_robin_schedule, mix_sources
from reelmart.llm.decontamination import drop_contaminated
from reelmart.llm.queries import SCHEDULES, read_training_labels, write_and_check_tokens
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.llm.token_files import stored_order
from reelmart.llm.toxicity import drop_toxic, fit_toxicity
from reelmart.session import build_session
from reelmart.storage import files
from reelmart.storage.scratch import scratch_folder, short_lived, write_and_read


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled source documents."""
    training_docs = read_table(spark, sf_dir, "documents")
    return drop_toxic(
        docs, fit_toxicity(training_docs, read_training_labels(spark, sf_dir, "toxic"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times and sort the result into training order."""
    return mix_sources(docs, round_robin_schedule(*SCHEDULES))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Tokenize every row and write the token ids, preserving the stored row order.

    Returns each row's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, read from the files.
    """
    return write_and_check_tokens(docs, folder, stored_order())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write token files to ``folder`` (default: scratch).

    Each stage is checkpointed to shared storage, so losing an executor only recomputes part of one
    stage. A stage's input checkpoint and temporary files are deleted once its output is written.
    """
    *transform_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dirs = []
    for name, stage in transform_stages:
        checkpoint_dirs.append(scratch_folder(spark, name))
        with short_lived(spark):
            docs = write_and_read(stage(spark, docs, sf_dir), checkpoint_dirs[-1])
        if len(checkpoint_dirs) > 1:
            files.remove_if_own(spark, checkpoint_dirs.pop(0))
    return last_stage(spark, docs, sf_dir, folder)


def resume_pipeline(
    spark: SparkSession, sf_dir: str, work_dir: str
) -> dict[str, DataFrame]:
    """Run all but the last stage with checkpoints in ``work_dir``; return outputs by stage name.

    Completed stages are read from their checkpoints, so a restart repeats at most one stage.
    Checkpoints are keyed by a fingerprint of the source files: if those change, all stages rerun.
    Use a new ``work_dir`` after changing a stage. Completed checkpoints are never deleted.
    """
    checkpoint_root = f"{work_dir}/{fingerprint_tables(spark, sf_dir, 'documents', 'labels', 'benchmark')}"
    docs = read_table(spark, sf_dir, "documents")
    outputs = {}
    for name, stage in STAGES[:-1]:
        if not files.exists(spark, checkpoint_dir := f"{checkpoint_root}/{name}"):
            staging_dir = files.unique_folder_path(
                checkpoint_root, f"unfinished-{name}"
            )
            try:
                with short_lived(spark):
                    stage(spark, docs, sf_dir).write.parquet(staging_dir)
                files.move(spark, staging_dir, checkpoint_dir)
            finally:
                files.remove_if_own(spark, staging_dir)
        docs = outputs[name] = spark.read.parquet(checkpoint_dir)
    return outputs


def main(argv: Sequence[str] | None = None) -> None:
    """Write the token files and print each stage's output row count."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("tokens", help="a new folder for the token files")
    parser.add_argument(
        "--work-dir", required=True, help="keeps finished stages for a restart"
    )
    options = parser.parse_args(argv)
    spark = build_session()
    outputs = resume_pipeline(spark, options.tables, options.work_dir)
    token_index = write_tokens(spark, outputs["mixing"], options.tables, options.tokens)
    for name, docs in {
        "documents": read_table(spark, options.tables, "documents"),
        **outputs,
    }.items():
        print(f"{name}: {docs.count()} rows")
    row_count, token_count = token_index.agg(
        count("*"), zeroifnull(F.sum("n_tokens"))
    ).first()
    print(f"token_files: {row_count} rows, {token_count} tokens")


if __name__ == "__main__":
    main()
