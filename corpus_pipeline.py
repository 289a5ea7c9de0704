"""Turn raw documents into a training mix: filter, deduplicate, decontaminate, mask and mix.

Each stage takes (spark, documents, folder of tables). Its result is written to the shared
work folder and read again by the next one, so a lost executor never repeats a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import jobs
from marquee.session import run_dir

STAGES = [
    ("quality rules", jobs.drop_low_quality),
    ("near duplicates", jobs.drop_near_duplicates),
    ("benchmark decontamination", jobs.drop_benchmark_leaks),
    ("personal data", jobs.mask_personal_data),
    ("source mix", jobs.mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``; the result is the last stage's."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
