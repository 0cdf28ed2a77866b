"""From raw documents to training tokens, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps; what it returns is written as
Parquet and read again for the next one, so a run can be taken up after any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationmaster.llm import queries
from stationmaster.session import configure, fresh_dir
from stationmaster.sources.tables import table_path

STAGES = [
    ("quality classifier", queries.keep_good),
    ("line dedup", queries.keep_own_lines),
    ("near-duplicate join", queries.keep_one_of_similar),
    ("source mix", queries.keep_mix),
    ("token encoding", queries.to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table below `sf_dir`; intermediate tables lie in the shared folder."""
    configure(spark)
    out = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
