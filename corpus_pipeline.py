"""From raw documents to token IDs: the stages of the corpus pipeline.

Each stage gets the documents that the one before it kept. Its result is written
to the shared checkpoint folder and read back, so a lost executor never costs more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.llm.decontamination import keep_uncontaminated
from fareflow.llm.language import keep_identified
from fareflow.llm.near_duplicates import keep_one_of_each
from fareflow.llm.segmentation import with_pieces
from fareflow.llm.surrogates import with_private_text_replaced
from fareflow.llm.tables import read_table
from fareflow.session import scratch_folder

# Each function takes (spark, docs, tables_dir). All but the last return the
# columns of documents.
STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", with_private_text_replaced),
    ("segmentation", with_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a table directory."""
    docs = read_table(spark, tables_dir, "documents")
    folder = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
